"""Readers for the stored location tree and the raw input tables.

Every table is read from ``<root>/<name>.parquet`` with a fixed column list,
so that Catalyst prunes the scan to the columns a query uses and pushes its
filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


TARGET_COLUMNS = ["path", "category", "specific", "year", "target"]
INTENSITY_COLUMNS = [
    "path", "file_year", "category", "specific",
    "description", "material_unit", "production_unit", "resource", "intensity",
]
INDICATOR_COLUMNS = ["path", "file_year", "resource", "indicator", "factor"]


def canonical_targets(cells: DataFrame) -> DataFrame:
    """Stored target cells as (path, category, specific, year, target)."""
    return cells.select(
        F.col("node_path").alias("path"), "category", "specific",
        F.col("year").cast("int").alias("year"), F.col("target").cast("double").alias("target"),
    )


def canonical_intensities(cells: DataFrame) -> DataFrame:
    """Stored intensity cells with the node path renamed to ``path``."""
    return cells.select(
        F.col("node_path").alias("path"), F.col("file_year").cast("int").alias("file_year"),
        "category", "specific", "description", "material_unit", "production_unit", "resource",
        F.col("intensity").cast("double").alias("intensity"),
    )


def canonical_indicators(cells: DataFrame) -> DataFrame:
    """Stored indicator cells with the node path renamed to ``path``."""
    return cells.select(
        F.col("node_path").alias("path"), F.col("file_year").cast("int").alias("file_year"),
        "resource", "indicator", F.col("factor").cast("double").alias("factor"),
    )


@dataclass(frozen=True)
class StoredTree:
    """The three kinds of cells of a stored location tree, in canonical long form.

    targets:     path, category, specific, year, target
    intensities: path, file_year, category, specific, description,
                 material_unit, production_unit, resource, intensity
    indicators:  path, file_year, resource, indicator, factor

    ``file_year`` 0 marks a base file; a null value is a blank cell.
    """

    targets: DataFrame
    intensities: DataFrame
    indicators: DataFrame

    def with_targets(self, targets: DataFrame) -> "StoredTree":
        return StoredTree(targets.select(*TARGET_COLUMNS), self.intensities, self.indicators)


def read_stored_tree(spark: SparkSession, root: str) -> StoredTree:
    """Read the stored cell tables ``sdf_targets``, ``sdf_intensities`` and ``sdf_indicators``."""
    return StoredTree(
        canonical_targets(read_table(spark, root, "sdf_targets")),
        canonical_intensities(read_table(spark, root, "sdf_intensities")),
        canonical_indicators(read_table(spark, root, "sdf_indicators")),
    )
