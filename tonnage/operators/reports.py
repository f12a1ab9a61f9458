"""Report queries over demand and impacts.

Every sum skips nulls and an all-null sum is 0.  Reports group by leaf path
(and indicator), so they can be computed for all leaves at once; a path or
indicator filter is pushed below the aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonnage.functions import paths as P

GWP_INDICATOR = "GWP100 (kgCO2e/kg)"


def _sum(col: str, alias: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0.0)).alias(alias)


def _filter(df: DataFrame, **equal: object) -> DataFrame:
    for column, value in equal.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set, frozenset)):
            df = df.filter(F.col(column).isin(list(value)))
        else:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def prune_zero_series(df: DataFrame, series: list[str], within: list[str], value: str) -> DataFrame:
    """Drop the rows of every series that is 0 in all of its cells; other zeros stay."""
    w = Window.partitionBy(*within, *series)
    return df.withColumn("_keep", F.bool_or(F.col(value) != 0).over(w)).filter("_keep").drop("_keep")


def demand_over_years(demand: DataFrame, path: str | None = None) -> DataFrame:
    """(path, year, resource, demand) summed over techs; all-zero resources of a path dropped."""
    totals = _filter(demand, path=path).groupBy("path", "year", "resource").agg(_sum("demand", "demand"))
    return prune_zero_series(totals, ["resource"], ["path"], "demand")


def demand_by_tech(demand: DataFrame, year: int | None = None, path: str | None = None) -> DataFrame:
    """(path, tech, resource, demand) for one year or all; all-zero resources and techs dropped."""
    totals = (
        _filter(demand, year=year, path=path)
        .groupBy("path", P.tech_label().alias("tech"), "resource")
        .agg(_sum("demand", "demand"))
    )
    totals = prune_zero_series(totals, ["resource"], ["path"], "demand")
    return prune_zero_series(totals, ["tech"], ["path"], "demand")


def demand_by_resource(demand: DataFrame, year: int | None = None, path: str | None = None) -> DataFrame:
    """(path, resource, demand) for one year or all, keeping positive totals."""
    totals = _filter(demand, year=year, path=path).groupBy("path", "resource").agg(_sum("demand", "demand"))
    return totals.filter(F.col("demand") > 0)


def active_materials(demand: DataFrame, path: str | None = None) -> DataFrame:
    """Materials with positive demand over all years, per leaf."""
    return demand_by_resource(demand, None, path).select("path", "resource")


def rank_materials(demand: DataFrame) -> DataFrame:
    """Materials of each leaf ranked by total demand, largest first, ties by name."""
    totals = demand_by_resource(demand)
    w = Window.partitionBy("path").orderBy(F.col("demand").desc(), F.col("resource").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def impact_over_years(impacts: DataFrame, path: str | None = None, indicator: str | None = None) -> DataFrame:
    """(path, indicator, year, resource, impact); resources zero in every year dropped."""
    totals = (
        _filter(impacts, path=path, indicator=indicator)
        .groupBy("path", "indicator", "year", "resource")
        .agg(_sum("impact", "impact"))
    )
    return prune_zero_series(totals, ["resource"], ["path", "indicator"], "impact")


def impact_by_tech(impacts: DataFrame, year: int | None = None, path: str | None = None,
                   indicator: str | None = None) -> DataFrame:
    """(path, indicator, tech, resource, impact); all-zero resources and techs dropped."""
    totals = (
        _filter(impacts, year=year, path=path, indicator=indicator)
        .groupBy("path", "indicator", P.tech_label().alias("tech"), "resource")
        .agg(_sum("impact", "impact"))
    )
    totals = prune_zero_series(totals, ["resource"], ["path", "indicator"], "impact")
    return prune_zero_series(totals, ["tech"], ["path", "indicator"], "impact")


def impact_by_resource(impacts: DataFrame, year: int | None = None, path: str | None = None,
                       indicator: str | None = None) -> DataFrame:
    """(path, indicator, resource, impact), keeping non-zero totals (negatives stay)."""
    totals = (
        _filter(impacts, year=year, path=path, indicator=indicator)
        .groupBy("path", "indicator", "resource")
        .agg(_sum("impact", "impact"))
    )
    return totals.filter(F.col("impact") != 0)


def co2_by_material_year(impacts: DataFrame, indicator: str = GWP_INDICATOR) -> DataFrame:
    """CO2 per leaf, year and material, summed over technologies."""
    return impact_over_years(impacts, indicator=indicator).select(
        "path", "year", "resource", F.col("impact").alias("co2")
    )


def result_catalog(demand: DataFrame, impacts: DataFrame, grid: DataFrame) -> DataFrame:
    """One row: sorted indicators, sorted years, number of leaves and of leaf-years.

    The three inputs are tagged and aggregated together in one global
    aggregation, so no join of single-row results is needed.
    """
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    tagged = (
        impacts.select(F.lit(0).alias("t"), F.col("indicator").alias("s"), null_i.alias("y"))
        .unionByName(demand.select(F.lit(1).alias("t"), null_s.alias("s"), F.col("year").alias("y")))
        .unionByName(grid.select(F.lit(2).alias("t"), F.col("path").alias("s"), F.col("year").alias("y")))
    )
    return tagged.agg(
        F.sort_array(F.collect_set(F.when(F.col("t") == 0, F.col("s")))).alias("indicators"),
        F.sort_array(F.collect_set(F.when(F.col("t") == 1, F.col("y")))).alias("years"),
        F.count_distinct(F.when(F.col("t") == 2, F.col("s"))).alias("n_paths"),
        F.count_distinct(F.when(F.col("t") == 2, F.struct("s", "y"))).alias("n_results"),
    )


def slice_results(results: DataFrame, years: Iterable[int] | None = None,
                  paths: Iterable[str] | None = None, indicator: str | None = None) -> DataFrame:
    """Impacts with their demand, for given years, exact leaf paths and indicator (None = all)."""
    return _filter(results, year=None if years is None else list(years), path=None if paths is None else list(paths),
                   indicator=indicator)


def _labelled(df: DataFrame) -> DataFrame:
    labels = P.split_labels("path")
    return df.select("*", *[c.alias(n) for n, c in labels.items()]).filter(F.col("model").isNotNull())


def scenario_material_totals(demand: DataFrame) -> DataFrame:
    """Demand per (model, scenario, parameter, year, resource) over all locations."""
    return _labelled(demand).groupBy("model", "scenario", "parameter", "year", "resource").agg(
        _sum("demand", "demand"), F.count_distinct("location").alias("n_locations")
    )


def scenario_spread(demand: DataFrame) -> DataFrame:
    """Min and max demand over scenarios per (location, model, parameter, year, resource)."""
    per_leaf = _labelled(demand_over_years(demand))
    return per_leaf.groupBy("location", "model", "parameter", "year", "resource").agg(
        F.min("demand").alias("min_demand"), F.max("demand").alias("max_demand"),
        F.count_distinct("scenario").alias("n_scenarios"),
    )


def _group() -> F.Column:
    """The country group of a leaf: its first path segment, or '' at the root."""
    return F.coalesce(F.try_element_at(P.segments("path"), F.lit(1)), F.lit("")).alias("group")


def group_material_demand(demand: DataFrame) -> DataFrame:
    """Demand rolled up to country groups per year and resource."""
    return demand.groupBy(_group(), "year", "resource").agg(_sum("demand", "demand"))


def group_impacts(impacts: DataFrame) -> DataFrame:
    """Impacts rolled up to country groups per indicator, year and resource; zero sums stay."""
    return impacts.groupBy(_group(), "indicator", "year", "resource").agg(_sum("impact", "impact"))


def top_technologies_by_material(demand: DataFrame, number: int = 5) -> DataFrame:
    """The technologies with the greatest demand for each material, per scenario and year.

    ``share`` is a technology's part of the demand of all technologies with a
    positive sum.  Equal sums rank by category, then specific.
    """
    keys = ["model", "scenario", "parameter", "year", "resource"]
    totals = _labelled(demand).groupBy(*keys, "category", "specific").agg(F.sum("demand").alias("demand")).filter("demand > 0")
    group = Window.partitionBy(*keys)
    rank = F.row_number().over(group.orderBy(F.desc("demand"), "category", "specific"))
    return totals.select(*keys, rank.alias("rank"), "category", "specific", "demand",
                         (F.col("demand") / F.sum("demand").over(group)).alias("share")).filter(F.col("rank") <= number)


def intensity_data_origin(origins: DataFrame) -> DataFrame:
    """How many intensities of each country group and material come from which tree depth.

    Shallow origins are inherited defaults: they show where local data is missing.
    """
    counts = origins.groupBy(_group(), "resource", "depth").agg(F.count(F.lit(1)).alias("n_values"))
    total = F.sum("n_values").over(Window.partitionBy("group", "resource"))
    return counts.withColumn("share", F.col("n_values") / total)


def cumulative_material_demand(demand: DataFrame) -> DataFrame:
    """Per leaf and resource, demand by year and its running total over the leaf's years."""
    totals = demand.groupBy("path", "year", "resource").agg(_sum("demand", "demand"))
    w = Window.partitionBy("path", "resource").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn("cumulative", F.sum("demand").over(w))


def demand_change(demand: DataFrame) -> DataFrame:
    """Per leaf and material: demand by year, the previous target year and the change since it.

    The first year of a series has null ``previous_year`` and ``change``.
    Shows build-out waves: years where a leaf's need for a material jumps.
    """
    totals = demand.groupBy("path", "year", "resource").agg(_sum("demand", "demand"))
    w = Window.partitionBy("path", "resource").orderBy("year")
    return totals.select(
        "path", "year", "resource", "demand",
        F.lag("year").over(w).alias("previous_year"),
        (F.col("demand") - F.lag("demand").over(w)).alias("change"),
    )


def tech_impact_intensity(resolved_intensities: DataFrame, resolved_factors: DataFrame) -> DataFrame:
    """Impact per unit of production of each technology: sum over materials of intensity * factor.

    One row per (path, year, category, specific, indicator); products with a
    null side are skipped and an all-null sum is 0.  Compares technologies
    independently of how much of each is planned.
    """
    joined = resolved_intensities.join(resolved_factors, ["path", "year", "resource"])
    return joined.groupBy("path", "year", "category", "specific", "indicator").agg(
        F.coalesce(F.sum(F.col("intensity") * F.col("factor")), F.lit(0.0)).alias("impact_per_unit"))


def peak_demand_year(demand: DataFrame) -> DataFrame:
    """Year of the largest demand per leaf and material; the earliest year on ties."""
    per_year = demand_over_years(demand)
    pick = F.max(F.struct(F.col("demand"), (-F.col("year")).alias("neg_year")))
    return per_year.groupBy("path", "resource").agg(pick.alias("p")).select(
        "path", "resource", (-F.col("p.neg_year")).cast("int").alias("peak_year"), F.col("p.demand").alias("peak_demand")
    )


def approx_demand_quantiles(demand: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count and approximate p50, p90, p99 of leaf demand per resource and year.

    ``percentile_approx`` with relative rank error ``1 / accuracy``; it is a
    mergeable sketch, so partial aggregation happens before the shuffle.
    """
    per_year = demand_over_years(demand).filter(F.col("demand").isNotNull())
    q = F.percentile_approx("demand", [0.5, 0.9, 0.99], accuracy)
    return per_year.groupBy("resource", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "resource", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def demand_matrix(demand: DataFrame, path: str | None = None, year: int | None = None,
                  resources: list[str] | None = None) -> DataFrame:
    """Technology-by-resource matrix: one row per (path, year, tech), one column per resource.

    Pass ``resources`` to fix the columns; otherwise the distinct resources
    are looked up first (a small, bounded list).
    """
    d = _filter(demand, path=path, year=year)
    if resources is None:
        resources = sorted(r[0] for r in d.select("resource").distinct().collect())
    # One aggregation over all columns: a pivot would first move every single cell.
    return d.groupBy("path", "year", "category", "specific").agg(
        *[F.first(F.when(F.col("resource") == r, F.col("demand")), ignorenulls=True).alias(r) for r in resources])
