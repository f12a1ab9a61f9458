"""Material demand straight from imported inputs, without a stored tree.

Imported intensities hold for all years and sit at few nodes: the root,
country groups and countries.  So what a path inherits depends only on the
deepest of these nodes above it, and inheritance is worked out once per such
node instead of once per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.functions import paths as P
from tonnage.operators.hierarchy import closure
from tonnage.operators.joins import broadcast_if_small

TECH = ["category", "specific"]


def inherited_by_node(intensities: DataFrame) -> DataFrame:
    """(node, category, specific, resource, intensity) that holds at each node with cells: the deepest non-null value."""
    cells = intensities.filter("intensity IS NOT NULL").select(F.col("path").alias("ancestor"), *TECH, "resource", "intensity")
    nodes = closure(intensities.select("path").distinct())
    return nodes.join(cells, "ancestor").groupBy(F.col("path").alias("node"), *TECH, "resource").agg(
        F.max_by("intensity", "depth").alias("intensity"))


def with_nodes(targets: DataFrame, inherited: DataFrame) -> DataFrame:
    """The targets with the deepest ``node`` on their path that holds intensities; null if none does.

    These nodes are few, so they are looked up level by level, and targets
    don't have to move to their path's node.
    """
    nodes = inherited.select("node", P.depth("node").alias("level")).distinct()
    levels = sorted(r.level for r in nodes.select("level").distinct().collect())
    found = [F.lit(P.ROOT if 0 in levels else None).cast("string")]
    for level in filter(None, levels):
        held = nodes.filter(F.col("level") == level).select(F.col("node").alias(f"_node_{level}"))
        targets = targets.join(broadcast_if_small(held), P.ancestor_at("path", F.lit(level)) == F.col(f"_node_{level}"), "left")
        found.insert(0, F.col(f"_node_{level}"))
    return targets.withColumn("node", F.coalesce(*found)).drop(*[f"_node_{level}" for level in levels])


def with_intensities(targets: DataFrame, inherited: DataFrame, factors: DataFrame) -> DataFrame:
    """Every target with the ``intensity`` that it inherits, for each ``resource`` that has factors."""
    known = inherited.join(broadcast_if_small(factors.select("resource").distinct()), "resource", "left_semi")
    return with_nodes(targets, inherited).join(broadcast_if_small(known), ["node", *TECH]).drop("node")


def demand_of_targets(targets: DataFrame, inherited: DataFrame, factors: DataFrame) -> DataFrame:
    """Demand of every target for each resource that has factors: target * inherited intensity."""
    return with_intensities(targets, inherited, factors).select(
        "scenario", "path", "year", *TECH, "resource", (F.col("target") * F.col("intensity")).alias("demand"))


def without_intensities(targets: DataFrame, inherited: DataFrame) -> DataFrame:
    """(path, category, specific) of targeted technologies that inherit no intensity at all."""
    known = broadcast_if_small(inherited.select("node", *TECH).distinct())
    return with_nodes(targets, inherited).join(known, ["node", *TECH], "left_anti").select("path", *TECH).distinct()
