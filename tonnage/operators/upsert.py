"""Keep the latest submission of each model series.

A series is identified by its key columns; of all rows submitted for a key
the one with the greatest ``submitted_at`` wins, ties going to the greatest
``row_id``.  The winner's year cells replace everything earlier for that key.
Because the winner is a maximum, merging batches in any order, or the same
batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnage.functions import units as U

IAM_SERIES_KEY = ("model", "scenario", "region", "variable")
CAPACITY_SERIES_KEY = ("country", "scenario", "parameter", "variable")


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The winning wide row of every key (rows with a null key part are dropped)."""
    keys = list(keys)
    clean = rows.na.drop(subset=keys)
    values = [c for c in clean.columns if c not in keys]
    # max_by aggregates partially before the shuffle, so a series submitted very often is no hot task.
    win = clean.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct("submitted_at", "row_id")).alias("_w"))
    return win.select(*keys, *[F.col("_w")[c].alias(c) for c in values])


def to_long(winners: DataFrame, keys: Sequence[str], extra: Sequence[str] = (), markers: bool = True) -> DataFrame:
    """One row per key and non-null year cell.

    With ``markers`` a key whose winning row has no value keeps one marker
    row with a null year, so that a later merge still knows that key's
    winner; a table that is never merged again does not need them.
    """
    cells = [F.struct(F.lit(y).cast("int").alias("year"), F.col(c).cast("double").alias("value")) for c, y in U.year_columns(winners.columns)]
    none = F.lit(None)
    if markers:
        cells.append(F.struct(none.cast("int").alias("year"), none.cast("double").alias("value")))
    blank = F.coalesce(*[F.col(c) for c, _ in U.year_columns(winners.columns)], none).isNull()
    long = winners.select(*keys, *extra, "row_id", "submitted_at", blank.alias("_blank"), F.inline(F.array(*cells)))
    return long.filter("value IS NOT NULL OR (year IS NULL AND _blank)").drop("_blank")


def merge_latest(existing: DataFrame | None, batch_long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a long batch into a long table: per key, the rows of the latest submission."""
    keys = list(keys)
    both = batch_long if existing is None else existing.unionByName(batch_long)
    win = both.groupBy(*keys).agg(F.max(F.struct("submitted_at", "row_id")).alias("_w")).select(
        *keys, F.col("_w.submitted_at").alias("submitted_at"), F.col("_w.row_id").alias("row_id"))
    return both.join(win, [*keys, "submitted_at", "row_id"], "left_semi").distinct()


def values_only(table: DataFrame) -> DataFrame:
    """Drop the marker rows of keys whose winning row has no values."""
    return table.filter(F.col("year").isNotNull())
