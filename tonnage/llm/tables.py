"""Helpers that the text operators share: table access, joins that can split hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, named ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join rows to a table that was grouped by ``keys``.

    Grouping leaves that table partitioned by the keys, and Spark would reuse
    the partitioning for the join.  It splits partitions of a hot key only if
    both sides were shuffled for the join itself, so the join has one more key
    that follows from the others.
    """
    spread: Column = F.xxhash64(*keys)
    return rows.withColumn("_spread", spread).join(
        groups.withColumn("_spread", spread), [*keys, "_spread"], how
    ).drop("_spread")
