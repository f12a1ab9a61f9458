"""Join helpers that keep hot keys and small dimension tables in check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large table; beyond the bound the join falls back to a shuffle join that
    adaptive execution may still convert at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` into as many parts as the session's shuffles begin with.

    Adaptive execution puts parts of other shuffles together by their
    compressed size.  Where neighbouring rows are much alike, that size is so
    small that a task would get far more rows than it can hold.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def bucket_counts(members: DataFrame, keys: list[str], members_per_bucket: int = 256) -> DataFrame:
    """(*keys, _buckets): how many buckets each key's members are spread over."""
    counts = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_members"))
    return counts.select(*keys, F.ceil(F.col("_n_members") / F.lit(members_per_bucket)).cast("int").alias("_buckets"))


def fan_out_join(
    cells: DataFrame,
    members: DataFrame,
    keys: list[str],
    member_col: str,
    members_per_bucket: int = 256,
    buckets: DataFrame | None = None,
    salt: bool = True,
) -> DataFrame:
    """Inner join ``cells`` to ``members`` on ``keys`` where one key may be shared by very many members.

    Every node of a location tree joins the root's cells, so a plain shuffle
    join would send root cells times all nodes through one task.  Here each
    key gets ``ceil(members / members_per_bucket)`` buckets: a member falls
    in the bucket given by a hash of ``member_col``, and the key's cells are
    copied once per bucket.  The output of a hot key is then spread over
    many tasks while cold keys keep a single bucket and are not copied.
    Only keys with several buckets are looked up, and these are few, so that
    the members of a hot key are spread without meeting in one task first.

    ``salt=False`` is a plain join, for callers that know no key is hot.
    ``buckets`` may give precomputed (key columns..., _buckets) for a prefix
    of ``keys``, such as the bucket count of each ancestor; it is then
    reused instead of counting the members again.
    """
    if not salt:
        return cells.join(members, keys)
    counts = buckets if buckets is not None else bucket_counts(members, keys, members_per_bucket)
    bucket_keys = [k for k in keys if k in counts.columns]
    hot = broadcast_if_small(counts.filter("_buckets > 1"))
    n = F.coalesce("_buckets", F.lit(1))
    salted_members = members.join(hot, bucket_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(member_col)), n).cast("int")).drop("_buckets")
    salted_cells = cells.join(hot, bucket_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n - 1))).drop("_buckets")
    return salted_cells.join(salted_members, keys + ["_salt"]).drop("_salt")
