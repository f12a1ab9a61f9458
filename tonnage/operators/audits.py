"""Why material demand is what it is: its sources, and what drives its change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnage.operators import timeseries as TS
from tonnage.operators.calculate import TECH, MaterialModel
from tonnage.operators.joins import dealt
from tonnage.sources.tables import INTENSITY_COLUMNS, StoredTree


def explain_demand(model: MaterialModel) -> DataFrame:
    """Every row of material demand with the stored intensity cells that it rests on.

    ``method`` is ``given`` (the year has a value of its own), ``held`` (the last
    earlier value still holds), ``interpolated`` (between two values) or
    ``missing``.  The ``from_`` columns name node, file year and value of the
    year's own or last earlier cell, the ``to_`` columns those of the next one
    where values are interpolated.
    """
    year = F.col("year")
    rows = model.targeted_series.join(model.targets, ["path", *TECH]).withColumn(
        "points", TS.placed_anchors(F.col("anchors"), F.col("years")))
    before, after = TS.neighbours(F.col("points"), year)
    rows = rows.withColumns({"before": before, "after": after})
    before, after = F.col("before"), F.col("after")
    method = (F.when(before.isNull(), "missing").when(before["year"] == year, "given").when(after.isNull(), "held")
              .otherwise("interpolated"))

    def cell(point: F.Column, side: str) -> list[F.Column]:
        return [point["origin"].alias(f"{side}_path"), point["file_year"].alias(f"{side}_file_year"), point["value"].alias(f"{side}_intensity")]

    return rows.select(
        "path", "year", *TECH, "resource", (F.col("target") * TS.interpolated(before, after, year)).alias("demand"),
        method.alias("method"), *cell(before, "from"), *cell(F.when(method == "interpolated", after), "to"))


def demand_change_drivers(intensities: DataFrame, targets: DataFrame) -> DataFrame:
    """Change of demand since each leaf's first year, split into what production and what intensities cause.

    Both parts are sums over technologies.  A missing target counts as 0; a
    technology without an intensity in one of the two years is left out and
    counted in ``n_left_out``.
    """
    # Dealt by leaf and technology, the years of a series and their targets meet without moving again.
    series = Window.partitionBy("path", *TECH, "resource").orderBy("year")
    first = F.first(F.struct("year", "intensity")).over(series)
    later = dealt(intensities, "path", *TECH).withColumn("first", first).filter("year > first.year")
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "target"))).alias("targets")
    rows = later.join(targets.filter("year IS NOT NULL").groupBy("path", *TECH).agg(by_year), ["path", *TECH], "left")
    t0, t1 = (F.coalesce(F.try_element_at("targets", year), F.lit(0.0)) for year in (F.col("first.year"), F.col("year")))
    i0, i1 = F.col("first.intensity"), F.col("intensity")
    return rows.groupBy("path", "year", "resource").agg(
        F.coalesce(F.sum((t1 - t0) * (i0 + i1) / 2), F.lit(0.0)).alias("production_part"),
        F.coalesce(F.sum((i1 - i0) * (t0 + t1) / 2), F.lit(0.0)).alias("intensity_part"),
        F.count_if(i0.isNull() | i1.isNull()).alias("n_left_out"))


def with_base_intensities(model: MaterialModel, base: DataFrame) -> MaterialModel:
    """The same run with other base intensities at every node; yearly cells, targets and leaves stay."""
    tree = model.tree
    cells = tree.intensities.filter("file_year != 0").unionByName(base.select(*INTENSITY_COLUMNS))
    return MaterialModel(StoredTree(tree.targets, cells, tree.indicators), leaves=model.leaves)


def compare_demand(old: DataFrame, new: DataFrame) -> DataFrame:
    """(path, year, resource, old_demand, new_demand), summed over technologies; null where a run has no value."""
    def tagged(demand: DataFrame, old: bool) -> DataFrame:
        return demand.select("path", "year", "resource", "demand", F.lit(old).alias("old"))

    side = lambda old: F.sum(F.when(F.col("old") == old, F.col("demand")))
    return tagged(old, True).unionByName(tagged(new, False)).filter("demand IS NOT NULL").groupBy("path", "year", "resource").agg(
        side(True).alias("old_demand"), side(False).alias("new_demand"))
