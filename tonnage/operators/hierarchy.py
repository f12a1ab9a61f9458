"""The location tree: nodes, leaves, ancestor closure and cell inheritance.

There is no tree object and no recursion: a path is exploded into its
ancestors with array functions.  What a leaf inherits depends only on the
deepest node on its path that holds coefficients.  So inheritance is worked out
once per such node: an equi-join of its ancestors to the cells stored there,
and the deepest non-null value per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.functions import paths as P
from tonnage.operators.joins import fan_out_join
from tonnage.sources.tables import StoredTree


def node_paths(tree: StoredTree) -> DataFrame:
    """Distinct node paths that hold at least one cell of any kind."""
    return (
        tree.targets.select("path")
        .unionByName(tree.intensities.select("path"))
        .unionByName(tree.indicators.select("path"))
        .distinct()
    )


def inner_nodes(tree: StoredTree) -> DataFrame:
    """Distinct paths that are a proper ancestor of some stored node."""
    return node_paths(tree).select(F.explode(P.proper_ancestors("path")).alias("path")).distinct()


def leaves(tree: StoredTree) -> DataFrame:
    """Leaves: nodes with target cells that are no proper ancestor of any stored node."""
    return tree.targets.select("path").distinct().join(inner_nodes(tree), "path", "left_anti")


def node_table(tree: StoredTree) -> DataFrame:
    """Every stored node and all its ancestors: path, parent, depth, has_targets, is_leaf."""
    stored = node_paths(tree)
    all_nodes = stored.select(F.explode(P.ancestors_or_self("path")).alias("a")).select(
        F.col("a.ancestor").alias("path")
    ).distinct()
    targeted = tree.targets.select("path").distinct().withColumn("has_targets", F.lit(True))
    leaf = leaves(tree).withColumn("is_leaf", F.lit(True))
    return (
        all_nodes.join(targeted, "path", "left")
        .join(leaf, "path", "left")
        .select(
            "path",
            P.parent("path").alias("parent"),
            P.depth("path").alias("depth"),
            F.coalesce("has_targets", F.lit(False)).alias("has_targets"),
            F.coalesce("is_leaf", F.lit(False)).alias("is_leaf"),
        )
    )


def closure(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """(path, ancestor, depth) for each path and each of its ancestors-or-self."""
    return paths.select(path_col, F.explode(P.ancestors_or_self(path_col)).alias("a")).select(
        F.col(path_col).alias("path"), F.col("a.ancestor").alias("ancestor"), F.col("a.depth").alias("depth")
    )


def node_ancestors(nodes: DataFrame) -> DataFrame:
    """(node, ancestor, distance) for every node and each proper ancestor."""
    c = closure(nodes.select("path")).filter(F.col("ancestor") != F.col("path"))
    return c.select(
        F.col("path").alias("node"), "ancestor", (P.depth("path") - F.col("depth")).cast("int").alias("distance")
    )


def coefficient_nodes(tree: StoredTree) -> DataFrame:
    """(node) of every path that holds intensity or indicator cells, blank or not."""
    return tree.intensities.select(F.col("path").alias("node")).unionByName(tree.indicators.select(F.col("path").alias("node"))).distinct()


def nearest_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """(path, node): the deepest of ``nodes`` on each path; paths without one are left out."""
    above = closure(paths.select("path").distinct()).withColumnRenamed("ancestor", "node")
    return above.join(nodes.select("node").distinct(), "node").groupBy("path").agg(
        F.max_by("node", "depth").alias("node"))


def dedupe_cells(cells: DataFrame, keys: list[str], value: str, what: str) -> DataFrame:
    """One row per key; repeated equal values count once and two different numbers fail the job.

    A blank (null) beside a number gives way to it.  The check is part of the
    plan (``raise_error``), so it runs on the executors with the aggregation.
    """
    agg = cells.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    message = F.concat(
        F.lit(f"conflicting {what} values for key "),
        F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]),
    )
    return agg.select(*keys, F.when(F.col("_lo") != F.col("_hi"), F.raise_error(message)).otherwise(F.col("_lo")).alias(value))


def inherit(
    cells: DataFrame,
    node_closure: DataFrame,
    keys: list[str],
    value: str,
    members_per_bucket: int = 256,
    buckets: DataFrame | None = None,
    salt: bool = True,
    only: Sequence[str] = (),
) -> DataFrame:
    """Per node and key, the non-null value of the deepest node on the path from the root, and its ``origin``.

    ``cells`` holds one row per (path, *keys) with ``value`` (see
    ``dedupe_cells``), ``node_closure`` (path, ancestor, depth).  If it also
    has the key columns ``only``, a node gets just the keys it names.  A key all of
    whose cells are blank resolves to null; zero is a value.
    """
    c = cells.withColumnRenamed("path", "ancestor")
    members = node_closure.withColumnRenamed("path", "member")
    joined = fan_out_join(c, members, ["ancestor", *only], "member", members_per_bucket, buckets=buckets, salt=salt)
    given = F.when(F.col(value).isNotNull(), F.struct("depth", F.col(value).alias("value"), F.col("ancestor").alias("origin")))
    return joined.groupBy(F.col("member").alias("path"), *keys).agg(F.max_by(given, given["depth"]).alias("given")).select(
        "path", *keys, F.col("given.value").alias(value), F.col("given.origin").alias("origin"))
