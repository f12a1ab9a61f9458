"""Tables that grow by versions: a new version replaces all earlier rows of the keys that it names.

Each version is one folder, complete before it becomes visible.  No file is
ever changed, so readers aren't disturbed, and a version that is delivered
again is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tonnage.operators import upsert as UP
from tonnage.operators.joins import broadcast_if_small
from tonnage.sinks import storage


def publish(rows: DataFrame, table: str, version: int) -> None:
    """Add a version to a table, unless it is there."""
    spark, base = rows.sparkSession, table.rstrip("/")
    if storage.exists(spark, f"{base}/version={version}"):
        return
    staged = f"{base}/_staged/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staged)
    storage.rename(spark, staged, f"{base}/version={version}")


def versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in storage.list_names(spark, table) if name.startswith("version="))


def newest(spark: SparkSession, table: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The rows of each key's newest version, or of the newest one before another; None if the table has none."""
    found = [v for v in versions(spark, table) if before is None or v < before]
    if not found:
        return None
    rows = spark.read.option("basePath", table).parquet(*[f"{table.rstrip('/')}/version={v}" for v in found])
    if len(found) == 1:
        return rows.drop("version")
    last = rows.groupBy(*keys).agg(F.max("version").alias("version"))
    return rows.join(broadcast_if_small(last), [*keys, "version"], "left_semi").drop("version")


#: Submissions of one scenario are replaced together.
SCENARIO = ["model", "scenario"]


def merge_submissions(rows: DataFrame, table: str, keys: Sequence[str] = UP.IAM_SERIES_KEY, extra: Sequence[str] = ("unit",)) -> DataFrame:
    """Merge wide submissions into a table of the latest value of every series and year, and return the table.

    Only scenarios for which a later submission arrived are written; what has
    been merged before changes nothing.
    """
    spark = rows.sparkSession
    batch = UP.to_long(UP.latest_rows(rows, keys), keys, extra)
    stored = newest(spark, table, SCENARIO)
    if stored is None:
        if rows.na.drop(subset=list(keys)).isEmpty():
            return UP.values_only(batch)
    else:
        batch = storage.materialize(batch, "submissions")
        old = stored.join(broadcast_if_small(batch.select(*SCENARIO).distinct()), SCENARIO, "left_semi")
        merged = UP.merge_latest(old, batch.select(*old.columns), keys)
        changed = merged.join(old, [*keys, "submitted_at", "row_id"], "left_anti").select(*SCENARIO).distinct()
        batch = storage.materialize(merged.join(changed, SCENARIO, "left_semi"), "merged-submissions")
        if batch.isEmpty():
            return UP.values_only(stored)
    publish(batch, table, max(versions(spark, table), default=0) + 1)
    return UP.values_only(newest(spark, table, SCENARIO))
