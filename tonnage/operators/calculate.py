"""The material model of a stored tree: resolved inputs, demand and impacts.

``MaterialModel`` builds one lazy plan per result.  Intermediate results that
several outputs share are attributes computed once per model.

    intensity(leaf, year, tech, resource)   = interpolate(inherit(intensity cells))
    factor(leaf, year, resource, indicator) = interpolate(inherit(indicator cells))
    demand                                  = target * intensity
    impact                                  = demand * factor
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnage.functions import paths as P
from tonnage.operators import hierarchy as H
from tonnage.operators import timeseries as TS
from tonnage.operators.joins import bucket_counts, fan_out_join
from tonnage.sinks.storage import materialize
from tonnage.sources.tables import StoredTree

TECH = ["category", "specific"]
INTENSITY_KEYS = ["file_year", "category", "specific", "resource"]
FACTOR_KEYS = ["file_year", "resource", "indicator"]


class MaterialModel:
    """Lazy DataFrames of every stage of a material run over one stored tree."""

    def __init__(self, tree: StoredTree, members_per_bucket: int = 256, leaves: DataFrame | None = None,
                 checkpoint: bool = True):
        """``leaves`` restricts the run to some leaves (a subset of the tree's leaves).

        With ``checkpoint`` the tables that several later stages start from
        (the leaves' target keys, from which leaves, grid and targeted
        technologies follow, each leaf's node, and the nodes' resource sets) are written once
        under the session's checkpoint folder, so the plans built on them do
        not repeat the scans and shuffles that derive them, and the optimizer
        sees their real sizes.
        """
        self.tree = tree
        self.members_per_bucket = members_per_bucket
        self._leaves = leaves
        self._checkpoint = checkpoint

    def _solid(self, df: DataFrame, purpose: str) -> DataFrame:
        if not self._checkpoint:
            return df
        return materialize(df, purpose)

    # --- tree structure -------------------------------------------------
    @cached_property
    def leaves(self) -> DataFrame:
        return self.target_keys.select("path").distinct()

    @cached_property
    def leaf_nodes(self) -> DataFrame:
        """(path, node, years) of every leaf with coefficients on its path.

        ``node`` is the deepest node there that holds any: all that a leaf
        inherits depends on it alone.  ``years`` is the leaf's sorted grid.
        """
        years = self.target_keys.groupBy("path").agg(F.sort_array(F.collect_set("year")).alias("years"))
        return self._solid(H.nearest_nodes(years, H.coefficient_nodes(self.tree)).join(years, "path"), "leaf-nodes")

    @cached_property
    def node_closure(self) -> DataFrame:
        """(path, ancestor, depth) of every node that some leaf inherits from."""
        return H.closure(self.leaf_nodes.select("node").distinct(), "node")

    @cached_property
    def ancestor_buckets(self) -> DataFrame:
        """(ancestor, _buckets): nodes below each ancestor spread over buckets for hot-key joins."""
        return bucket_counts(self.node_closure, ["ancestor"], self.members_per_bucket)

    @cached_property
    def hot_ancestors(self) -> bool:
        """Whether some ancestor has more nodes than one bucket holds (then joins on it are bucketed)."""
        top = self.ancestor_buckets.agg(F.max("_buckets")).first()[0]
        return top is not None and top > 1

    def _at_leaves(self, by_node: DataFrame) -> DataFrame:
        """Give every leaf the rows of its node."""
        return self.leaf_nodes.select("path", "node").join(by_node.withColumnRenamed("path", "node"), "node").drop("node")

    @cached_property
    def leaf_target_cells(self) -> DataFrame:
        """Target cells stored at leaves, repeats included."""
        leaves = self._leaves.select("path") if self._leaves is not None else H.leaves(self.tree)
        return self.tree.targets.join(leaves, "path", "left_semi")

    @cached_property
    def target_keys(self) -> DataFrame:
        """Distinct (leaf, tech, year) of the leaves' target cells, blank or not."""
        return self._solid(self.leaf_target_cells.select("path", *TECH, "year").distinct(), "target-keys")

    @cached_property
    def targets(self) -> DataFrame:
        """One target per (leaf, tech, year); differing repeats fail the job."""
        return H.dedupe_cells(self.leaf_target_cells, ["path", *TECH, "year"], "target", "target")

    @cached_property
    def targeted_techs(self) -> DataFrame:
        return self.target_keys.select("path", *TECH).distinct()

    @cached_property
    def grid(self) -> DataFrame:
        return TS.year_grid(self.target_keys)

    # --- coefficient cells ---------------------------------------------
    @cached_property
    def intensity_cells(self) -> DataFrame:
        return H.dedupe_cells(self.tree.intensities, ["path", *INTENSITY_KEYS], "intensity", "intensity")

    @cached_property
    def factor_cells(self) -> DataFrame:
        return H.dedupe_cells(self.tree.indicators, ["path", *FACTOR_KEYS], "factor", "factor")

    # --- inheritance ------------------------------------------------------
    def _inherit(self, cells: DataFrame, keys: list[str], value: str) -> DataFrame:
        return H.inherit(cells, self.node_closure, keys, value, self.members_per_bucket, self.ancestor_buckets, self.hot_ancestors)

    @cached_property
    def targeted_node_intensities(self) -> DataFrame:
        """``node_intensities`` of the technologies that leaves of each node target."""
        techs = self.leaf_nodes.select("path", "node").join(self.targeted_techs, "path").select(F.col("node").alias("path"), *TECH).distinct()
        return H.inherit(self.intensity_cells, self.node_closure.join(techs, "path"), INTENSITY_KEYS, "intensity",
                         self.members_per_bucket, self.ancestor_buckets, self.hot_ancestors, only=TECH)

    @cached_property
    def node_intensities(self) -> DataFrame:
        """What holds at each node: (path, *keys, intensity, origin)."""
        return self._inherit(self.intensity_cells, INTENSITY_KEYS, "intensity")

    @cached_property
    def node_factors(self) -> DataFrame:
        return self._inherit(self.factor_cells, FACTOR_KEYS, "factor")

    @cached_property
    def inherited_intensities(self) -> DataFrame:
        """Every declared intensity key of every leaf, targeted or not."""
        return self._at_leaves(self.node_intensities.drop("origin"))

    @cached_property
    def inherited_factors(self) -> DataFrame:
        return self._at_leaves(self.node_factors.drop("origin"))

    @cached_property
    def node_resources(self) -> DataFrame:
        """(path, resource, in_intensities, in_factors) for every resource declared on a node's path."""
        tagged = (self.tree.intensities.select("path", "resource", F.lit(True).alias("i"), F.lit(False).alias("f"))
                  .unionByName(self.tree.indicators.select("path", "resource", F.lit(False).alias("i"),
                                                           F.lit(True).alias("f")))
                  .groupBy("path", "resource").agg(F.bool_or("i").alias("i"), F.bool_or("f").alias("f")))
        members = self.node_closure.withColumnRenamed("path", "member")
        joined = fan_out_join(tagged.withColumnRenamed("path", "ancestor"), members, ["ancestor"], "member",
                              self.members_per_bucket, buckets=self.ancestor_buckets, salt=self.hot_ancestors)
        return self._solid(joined.groupBy(F.col("member").alias("path"), "resource").agg(
            F.bool_or("i").alias("in_intensities"), F.bool_or("f").alias("in_factors")), "node-resources")

    @cached_property
    def common_node_resources(self) -> DataFrame:
        return self.node_resources.filter("in_intensities AND in_factors").select("path", "resource")

    @cached_property
    def intensity_resources(self) -> DataFrame:
        return self._at_leaves(self.node_resources.filter("in_intensities").select("path", "resource"))

    @cached_property
    def factor_resources(self) -> DataFrame:
        return self._at_leaves(self.node_resources.filter("in_factors").select("path", "resource"))

    @cached_property
    def common_resources(self) -> DataFrame:
        return self._at_leaves(self.common_node_resources)

    # --- series of anchors ------------------------------------------------
    @cached_property
    def node_intensity_series(self) -> DataFrame:
        """(path, category, specific, resource, anchors, has_base) of each node's targeted technologies and common resources."""
        series = TS.series_of(self.targeted_node_intensities, ["path", *TECH, "resource"], "intensity")
        return series.join(self.common_node_resources, ["path", "resource"], "left_semi")

    @cached_property
    def node_factor_series(self) -> DataFrame:
        series = TS.series_of(self.node_factors, ["path", "resource", "indicator"], "factor")
        return series.join(self.common_node_resources, ["path", "resource"], "left_semi")

    @cached_property
    def targeted_series(self) -> DataFrame:
        """Intensity series of the techs targeted at each leaf, with the leaf's ``years``."""
        return self.leaf_nodes.join(self.targeted_techs, "path").join(
            self.node_intensity_series.withColumnRenamed("path", "node"), ["node", *TECH])

    # --- resolved inputs ----------------------------------------------------
    @cached_property
    def resolved_intensities(self) -> DataFrame:
        """(path, year, category, specific, resource, intensity) on each leaf's grid."""
        return TS.resolve_series(self.targeted_series, [*TECH, "resource"], "intensity")

    @cached_property
    def resolved_factors(self) -> DataFrame:
        """(path, year, resource, indicator, factor) on each leaf's grid."""
        series = self.leaf_nodes.join(self.node_factor_series.withColumnRenamed("path", "node"), "node")
        return TS.resolve_series(series, ["resource", "indicator"], "factor")

    # --- products -----------------------------------------------------------
    @cached_property
    def demand_series(self) -> DataFrame:
        """(path, category, specific, resource, demands): the years with a target and their demand, as one array.

        Years are worked out within a row, so that joins move series and not their years.
        """
        cells = self.targets.filter("year IS NOT NULL").groupBy("path", *TECH).agg(F.collect_list(F.struct("year", "target")).alias("cells"))
        series = self.leaf_nodes.join(cells, "path").join(self.node_intensity_series.withColumnRenamed("path", "node"), ["node", *TECH])
        points = series.withColumn("points", TS.placed_anchors(F.col("anchors"), F.col("years")))

        def at(cell: Column) -> Column:
            intensity = TS.interpolated(*TS.neighbours(F.col("points"), cell["year"]), cell["year"])
            return F.struct(cell["year"].alias("year"), (cell["target"] * intensity).alias("demand"))

        return points.select("path", *TECH, "resource", F.transform("cells", at).alias("demands"))

    @cached_property
    def factor_series(self) -> DataFrame:
        """(path, resource, indicator, factors): the factor of every year of the leaf's grid, as a map."""
        series = self.leaf_nodes.join(self.node_factor_series.withColumnRenamed("path", "node"), "node")
        points = series.withColumn("points", TS.placed_anchors(F.col("anchors"), F.col("years")))
        values = F.transform("years", lambda year: TS.interpolated(*TS.neighbours(F.col("points"), year), year))
        return points.select("path", "resource", "indicator", F.map_from_arrays("years", values).alias("factors"))

    @cached_property
    def demand(self) -> DataFrame:
        """Material demand: target * intensity where the tech has a target cell that year."""
        return TS.unfolded(self.demand_series, "demands").select("path", "year", *TECH, "resource", "demand")

    @cached_property
    def results(self) -> DataFrame:
        """Demand and its impact per indicator, one row each."""
        rows = TS.unfolded(self.demand_series.join(self.factor_series, ["path", "resource"]), "demands")
        return rows.select("path", "year", "indicator", *TECH, "resource", "demand",
                           (F.col("demand") * F.try_element_at("factors", F.col("year"))).alias("impact"))

    @cached_property
    def impacts(self) -> DataFrame:
        return self.results.drop("demand")

    @cached_property
    def resource_impacts(self) -> DataFrame:
        """Impacts summed over technologies: demand is summed first, so fewer rows meet the factors."""
        summed = self.demand.groupBy("path", "year", "resource").agg(F.sum("demand").alias("demand"))
        return summed.join(self.resolved_factors, ["path", "year", "resource"]).select(
            "path", "year", "indicator", "resource", (F.col("demand") * F.col("factor")).alias("impact"))

    @cached_property
    def intensity_origins(self) -> DataFrame:
        """(path, category, specific, resource, depth): how deep the node lies that gives each base intensity.

        The depth is null where all base cells on the leaf's path are blank.
        """
        base = F.get(F.filter("anchors", lambda a: a["file_year"] == 0), F.lit(0))
        return self.targeted_series.filter("has_base").select("path", *TECH, "resource", P.depth(base["origin"]).alias("depth"))

    @cached_property
    def resolved_inputs(self) -> DataFrame:
        return inputs_of(self.targets, self.resolved_intensities, self.resolved_factors)

    @cached_property
    def rebased(self) -> DataFrame:
        """Inherited base intensities moved to each leaf's first grid year, unless a yearly value stands there."""
        series = TS.series_of(self.node_intensities, ["path", *TECH, "resource"], "intensity").filter("has_base")
        first = self.leaf_nodes.join(series.withColumnRenamed("path", "node"), "node").withColumn("first", F.get("years", F.lit(0)))
        own = F.get(F.filter("anchors", lambda a: a["file_year"] == F.col("first")), F.lit(0))
        base = F.get(F.filter("anchors", lambda a: a["file_year"] == 0), F.lit(0))
        return first.select("path", F.col("first").alias("year"), *TECH, "resource",
                            F.coalesce(own["value"], base["value"]).alias("intensity"), own.isNull().alias("from_base"))

    # --- keys of results ------------------------------------------------------
    @cached_property
    def demand_keys(self) -> DataFrame:
        """(path, category, specific, year) with any demand row, found without computing demand."""
        techs = self.node_intensity_series.select(F.col("path").alias("node"), *TECH).distinct()
        return self.target_keys.join(self.leaf_nodes.select("path", "node"), "path").join(techs, ["node", *TECH], "left_semi").drop("node")

    def demand_resources(self) -> list[str]:
        """The materials with any demand row, sorted, found without computing demand."""
        return sorted(r[0] for r in self.node_intensity_series.select("resource").distinct().collect())

    @cached_property
    def impact_keys(self) -> DataFrame:
        """(path, resource, indicator) of nodes whose leaves have any impact row, found without computing impacts."""
        techs = self.leaf_nodes.join(self.targeted_techs, "path").select(F.col("node").alias("path"), *TECH).distinct()
        used = self.node_intensity_series.join(techs, ["path", *TECH], "left_semi").select("path", "resource").distinct()
        return self.node_factor_series.join(used, ["path", "resource"], "left_semi").select("path", "resource", "indicator")


def demand_of(targets: DataFrame, intensities: DataFrame) -> DataFrame:
    """Material demand: target * intensity where the tech has a target cell that year.

    The year comes first among the join's keys.  A merge join then gives its rows
    ordered by year, as they are written, and tasks don't sort them again.
    """
    return intensities.join(targets, ["year", "path", *TECH]).select(
        "path", "year", *TECH, "resource", (F.col("target") * F.col("intensity")).alias("demand"))


def impacts_of(demand: DataFrame, factors: DataFrame) -> DataFrame:
    """Demand and its impact per indicator: impact = demand * factor, not summed over resources.

    As in ``demand_of``, rows of a merge join come ordered by year.
    """
    return demand.join(factors, ["year", "path", "resource"]).select(
        "path", "year", "indicator", *TECH, "resource", "demand", (F.col("demand") * F.col("factor")).alias("impact"))


def inputs_of(targets: DataFrame, intensities: DataFrame, factors: DataFrame) -> DataFrame:
    """Targets, intensities and factors of every leaf-year in one long table."""
    null = F.lit(None).cast("string")
    t = targets.select(F.lit("target").alias("kind"), "path", "year", *TECH, null.alias("resource"), null.alias("indicator"),
                       F.col("target").alias("value"))
    i = intensities.select(F.lit("intensity").alias("kind"), "path", "year", *TECH, "resource", null.alias("indicator"),
                           F.col("intensity").alias("value"))
    f = factors.select(F.lit("factor").alias("kind"), "path", "year", null.alias("category"), null.alias("specific"),
                       "resource", "indicator", F.col("factor").alias("value"))
    return t.unionByName(i).unionByName(f)
