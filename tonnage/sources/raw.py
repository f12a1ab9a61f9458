"""Readers of raw model exports and user-supplied cell sources.

Raw exports are CSV.  A plain file is read by Spark's CSV reader with every
column as text and numeric-looking columns cast afterwards.  Materials tables
carry a title line before the header; those files are read whole per task
(``binaryFile``) and parsed with pandas, because Spark's CSV reader cannot
skip leading lines.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonnage.sources.tables import INDICATOR_COLUMNS, INTENSITY_COLUMNS, TARGET_COLUMNS, StoredTree


def _sniff(sample: str) -> str:
    try:
        return csv.Sniffer().sniff(sample, delimiters=",;\t|").delimiter
    except csv.Error:
        return ","


def _cast_numbers(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.select(*[(F.col(f"`{c}`").try_cast("double").alias(c) if c in numeric else F.col(f"`{c}`"))
                       for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str, numeric: list[str] | None = None, sep: str | None = None,
                 skip_lines: int = 0) -> DataFrame:
    """Read raw CSV export files (one folder or glob) into a DataFrame.

    The result has every column that any file has, null where a file lacks it.
    ``numeric`` names the columns to cast to double (``try_cast``: text that
    is not a number becomes null).  ``sep=None`` sniffs the separator from
    each header.  ``skip_lines`` drops that many lines before the header of
    every file.
    """
    if skip_lines == 0:
        lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                              F.monotonically_increasing_id().alias("line"))
        firsts = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
        out = None
        # Files with equal headers are read together.
        for row in firsts.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect():
            part = spark.read.option("header", True).option("sep", sep or _sniff(row.header)).option("inferSchema", False).csv(row.files)
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
        if out is None:
            raise ValueError(f"no lines at {path}")
        return _cast_numbers(out, [c for c in numeric or [] if c in out.columns])
    files = spark.read.format("binaryFile").load(path).select("content")

    def table(content: bytes, **options) -> pd.DataFrame:
        lines = bytes(content).decode("utf-8-sig").splitlines()[skip_lines:]
        return pd.read_csv(io.BytesIO(bytes(content)), skiprows=skip_lines, sep=sep or _sniff("\n".join(lines[:2])), dtype=str,
                           keep_default_na=False, encoding="utf-8-sig", **options)

    def names(batches):
        for pdf in batches:
            yield pd.DataFrame([(i, c) for content in pdf["content"] for i, c in enumerate(table(content, nrows=0).columns)], columns=["place", "name"])

    found = files.mapInPandas(names, "place int, name string").groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()
    if not found:
        raise ValueError(f"no files at {path}")
    header = [row.name for row in found]

    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                cells = table(content).reindex(columns=header).astype(object)
                yield cells.where(cells.notna() & (cells != ""), None)

    schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    return _cast_numbers(files.mapInPandas(parse, schema), numeric or [])


SCHEMAS = {
    "targets": (TARGET_COLUMNS, {"year": "int", "target": "double"}),
    "intensities": (INTENSITY_COLUMNS, {"file_year": "int", "intensity": "double"}),
    "indicators": (INDICATOR_COLUMNS, {"file_year": "int", "factor": "double"}),
}


def check_source(df: DataFrame, kind: str) -> DataFrame:
    """Check that a user-supplied source has the canonical columns of ``kind`` and cast it to them."""
    columns, typed = SCHEMAS[kind]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{kind} source lacks columns {missing}")
    return df.select(*[F.col(c).cast(typed.get(c, "string")).alias(c) for c in columns])


def tree_from_sources(targets: DataFrame, intensities: DataFrame, indicators: DataFrame) -> StoredTree:
    """A tree from any three DataFrames with the canonical columns (see ``check_source``)."""
    return StoredTree(check_source(targets, "targets"), check_source(intensities, "intensities"),
                      check_source(indicators, "indicators"))
