"""Exact duplicates through an extendible-hash index on shared files.

Texts are hashed once.  A directory maps the leading bits of a hash to a
bucket: it doubles until every bucket holds at most ``capacity`` distinct
hashes, and cells below a bucket that need no split share it.  Tasks own
ranges of buckets and write them, sorted by hash, to the shared folder.  Where
rows share a hash, their texts are compared byte by byte, and unequal texts
are chained under it as separate entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tonnage.llm.tables import join_groups, texts_of
from tonnage.sinks.storage import materialize, scratch_folder

#: Distinct hashes in a bucket at most; a bucket then takes a few dozen MB.
CAPACITY = 1 << 20


def squeezed(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " ")


def cell(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a hash."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """Split overfull buckets by one more bit until none is overfull.

    ``keys`` has distinct hashes in ``key``.  Returns the directory (``cell``,
    ``bucket``) and its depth.  A bucket is named by its first cell.
    """
    depth, total = 0, keys.count()
    while total > capacity << depth:
        depth += 1
    while depth < 48 and keys.groupBy(cell(F.col("key"), depth).alias("cell")).count().filter(F.col("count") > capacity).head(1):
        depth += 1
    counts = keys.groupBy(cell(F.col("key"), depth).alias("cell")).agg(F.count("*").alias("n"))
    bucket = F.col("cell")
    if depth:
        pair = counts.groupBy(F.shiftright("cell", 1).alias("pair")).agg(F.sum("n").alias("both"))
        counts = counts.withColumn("pair", F.shiftright("cell", 1)).join(pair, "pair")
        bucket = F.when(F.col("both") <= capacity, F.shiftleft("pair", 1)).otherwise(F.col("cell"))
    return counts.select("cell", bucket.alias("bucket")), depth


def build_index(hashed: DataFrame, texts: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Write the index of all distinct texts to ``path`` and return it.

    ``hashed`` has ``doc_id``, ``key`` and ``digest`` of every row, ``texts``
    also ``text``.  An entry has ``bucket``, ``key``, ``digest``, ``keep_id``
    (the smallest id) and ``group_size``.
    """
    by_key = hashed.groupBy("key").agg(
        F.min("digest").alias("digest"), F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    by_key = materialize(by_key, "hashes")
    single = by_key.filter("group_size = 1")
    shared = by_key.filter("group_size > 1").select("key")
    chained = (
        texts.join(shared, "key", "left_semi").groupBy("key", "text")
        .agg(F.min("digest").alias("digest"), F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .drop("text")
    )
    cells, depth = directory(by_key.select("key"), capacity)
    entries = single.unionByName(chained).withColumn("cell", cell(F.col("key"), depth)).join(cells, "cell").drop("cell")
    entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose texts are equal but for the length and kind of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the
    squeezed text).  A null text is empty, and empty texts form a group like
    others.  Rows that repeat an id and a text all count, and are all kept or
    all dropped.  An empty table gives no rows; other columns are ignored.
    """
    texts = texts_of(docs, id_column, text_column).withColumn("text", squeezed(F.col("text")))
    texts = texts.withColumns({"key": F.xxhash64("text"), "digest": F.sha2("text", 256)})
    hashed = materialize(texts.select("doc_id", "key", "digest"), "text-hashes")
    entries = build_index(hashed, texts, scratch_folder(docs.sparkSession, "exact-index"), capacity)
    found = join_groups(hashed, entries.drop("bucket"), ["key", "digest"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
