"""Technology metadata: description, material unit and production unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

META = ["description", "material_unit", "production_unit"]


def node_tech_metadata(intensities: DataFrame) -> DataFrame:
    """Per (node, tech): each column from the base file if given there, else the latest yearly file.

    Among several values in the chosen file the smallest wins.
    """
    is_yearly = (F.col("file_year") != 0).cast("int")
    picks = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(is_yearly.alias("y"), (-F.col("file_year")).alias("f"), F.col(c).alias("v"))))
        .alias(c)
        for c in META
    ]
    return intensities.groupBy("path", "category", "specific").agg(*picks).select(
        "path", "category", "specific", *[F.col(f"{c}.v").alias(c) for c in META]
    )


def leaf_tech_metadata(node_meta: DataFrame, node_closure: DataFrame, leaf_nodes: DataFrame, targeted_techs: DataFrame) -> DataFrame:
    """Per leaf and targeted tech: each column from the deepest node on the path where it is non-null.

    This is worked out once per node that leaves inherit from (``node_closure``
    and ``leaf_nodes`` of the model), for the technologies that its leaves target.
    """
    tech = ["category", "specific"]
    placed = targeted_techs.join(leaf_nodes.select("path", "node"), "path", "left")
    picks = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("depth").alias("d"), F.col(c).alias("v")))).alias(c)
             for c in META]
    wanted = node_closure.withColumnRenamed("path", "node").join(placed.select("node", *tech).distinct(), "node")
    by_node = wanted.join(node_meta.withColumnRenamed("path", "ancestor"), ["ancestor", *tech]).groupBy("node", *tech).agg(*picks)
    return placed.join(by_node, ["node", *tech], "left").select(
        "path", "category", "specific", *[F.col(f"{c}.v").alias(c) for c in META])


def global_tech_metadata(leaf_meta: DataFrame) -> DataFrame:
    """One row per tech: each column from the leaf with the smallest path where it is non-null."""
    picks = [F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("path").alias("p"), F.col(c).alias("v")))).alias(c)
             for c in META]
    return leaf_meta.groupBy("category", "specific").agg(*picks).select(
        "category", "specific", *[F.col(f"{c}.v").alias(c) for c in META])
