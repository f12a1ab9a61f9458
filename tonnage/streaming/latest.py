"""Streams of model submissions kept as a table of the latest value of every series.

Every micro-batch is reduced to one row per series key, the one with the
greatest (submitted_at, row_id), and added to the table as one version under its
batch id.  A batch replayed after a failure finds its version there and is
skipped.  The table is the greatest row of every key over all versions, so late
rows win exactly when they were submitted later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnage.functions import units as U
from tonnage.operators import upsert as UP
from tonnage.sinks import versions

#: Files are taken together up to this size, as every batch has a fixed cost however small its files are.
BATCH_BYTES = 2 << 30


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a one-file glob."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_files(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files in batches of a number of files, or else of about ``BATCH_BYTES``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(spark, source))


def current_table(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame | None:
    """The latest submission of every key, as wide rows; None before the first batch."""
    found = versions.versions(spark, table_dir)
    if not found:
        return None
    rows = spark.read.parquet(*[f"{table_dir.rstrip('/')}/version={v}" for v in found])
    # Within one version every key has one row.
    return rows if len(found) == 1 else UP.latest_rows(rows, keys)


def run_latest_stream(spark: SparkSession, source: str, schema, keys: Sequence[str], extra: Sequence[str],
                      table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available files of ``source`` and return the long table of latest values."""
    keys = list(keys)
    stream = read_files(spark, source, schema, max_files_per_trigger)
    used = [*keys, *extra, "row_id", "submitted_at", *[c for c, _ in U.year_columns(stream.columns)]]
    query = (stream.select(*used).writeStream
             .foreachBatch(lambda batch, batch_id: versions.publish(UP.latest_rows(batch, keys), table_dir, batch_id))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    wide = current_table(spark, table_dir, keys)
    if wide is None:
        raise RuntimeError("the stream delivered no batch")
    long = U.unpivot_years(wide, [*keys, *extra, "row_id", "submitted_at"])
    return long.filter(F.col("value").isNotNull()).withColumn("year", F.col("year").cast("int"))


def scenario_submissions(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                         schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest value of every assessment-model series and year from a stream of submissions."""
    schema = schema or spark.read.parquet(source).schema
    table = run_latest_stream(spark, source, schema, UP.IAM_SERIES_KEY, ["unit"], table_dir, checkpoint_dir,
                              max_files_per_trigger)
    return table.select(*UP.IAM_SERIES_KEY, "year", "value", "unit", "row_id", "submitted_at")


def capacity_targets(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                     schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest value of every energy-model series and year from a stream of results."""
    schema = schema or spark.read.parquet(source).schema
    table = run_latest_stream(spark, source, schema, UP.CAPACITY_SERIES_KEY, [], table_dir, checkpoint_dir,
                              max_files_per_trigger)
    return table.select(*UP.CAPACITY_SERIES_KEY, "year", "value", "row_id")


def upsert_batch(existing: DataFrame | None, rows: DataFrame, keys: Sequence[str] = UP.IAM_SERIES_KEY,
                 extra: Sequence[str] = ("unit",)) -> DataFrame:
    """Merge a batch of wide submissions into a long latest-value table."""
    return UP.merge_latest(existing, UP.to_long(UP.latest_rows(rows, keys), keys, extra), keys)
