"""Near duplicates by improved consistent weighted sampling.

Texts are weighted sets of five-word runs, weighted by TF-IDF.  Each sample
picks one run of a text so that two texts agree with a probability equal to
their weighted Jaccard similarity (Ioffe, 2010).  Samples are banded, texts
that share a band are compared until all links within their bucket are joined,
and every link is verified by the exact weighted Jaccard similarity of the
whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tonnage.llm.components import components
from tonnage.llm.tables import join_groups, texts_of
from tonnage.llm.words import counted, mix, text_slices, word_hashes, word_runs
from tonnage.sinks.storage import materialize

RUN_WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 9, 3
#: Texts in a band's bucket up to which all are compared with each other.
SMALL_BUCKET = 8
#: Characters and texts that are compared with as many others in one task.
TASK_CHARACTERS, TASK_TEXTS = 1 << 20, 1500
#: Run frequencies are counted in so many cells; runs that share one are counted together.
CELL_BITS = 14
BLOCK = 1 << 10
_LOGS = -np.log((np.arange(1 << 13) + 0.5) / (1 << 13)).astype(np.float32)


def run_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word runs of each text with counts."""
    return counted(*word_runs(*word_hashes(texts), RUN_WORDS))


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts the runs of each cell occur; the last number counts the texts.

    The table has the same size for any corpus.
    """
    cells = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells + BLOCK, np.int64)
        for batch in text_slices(batches):
            runs, _, _ = run_counts(batch["text"])
            total[:cells] += np.bincount((runs & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
            total[cells] += batch.num_rows
        yield from blocks(total)

    def blocks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                total[block] = total.get(block, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["block", "counts"])

    kind = "block int, counts binary"
    added = texts.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    out = np.zeros((cells // BLOCK + 1, BLOCK), np.int64)
    for row in added.collect():
        out[row.block] = np.frombuffer(row.counts, np.int64)
    return out.reshape(-1)[:cells + 1]


def weights_of(frequencies: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each cell, from 1 for runs that all texts hold.

    It grows slowly, so that in a group of copies that holds much of the corpus
    the few edited words don't outweigh all that the copies share.
    """
    return (np.log10((frequencies[-1] + 1) / (np.minimum(frequencies[:-1], frequencies[-1]) + 1)) + 1).astype(np.float32)


def weighted_runs(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text with their TF-IDF weights."""
    runs, counts, first = run_counts(texts)
    return runs, counts.astype(np.float32) * idf[(runs & np.uint64(len(idf) - 1)).astype(np.int64)], first


def samples(runs: np.ndarray, weights: np.ndarray, first: np.ndarray, number: int) -> np.ndarray:
    """``number`` consistent weighted samples of each text that has runs, a row per text."""
    filled = np.flatnonzero(np.diff(first))
    starts, sizes = first[filled], np.diff(first)[filled]
    out = np.empty((len(filled), number), np.uint64)
    log_weight = np.log(weights)
    low = np.uint64((1 << 13) - 1)
    for i in range(number):
        bits = mix(runs + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        # Two gamma variates, each a sum of two exponentials, and a uniform one.
        r = _LOGS[bits & low] + _LOGS[(bits >> np.uint64(13)) & low]
        c = _LOGS[(bits >> np.uint64(26)) & low] + _LOGS[(bits >> np.uint64(39)) & low]
        beta = (bits >> np.uint64(52)).astype(np.float32) / 4096
        t = np.floor(log_weight / r + beta)
        value = np.log(c) - r * (t - beta + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes)) if len(starts) else starts
        chosen = least[np.searchsorted(least, starts)]
        out[:, i] = mix(runs[chosen] + t[chosen].astype(np.int64).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return out


def signatures(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per text: ``same`` (equal for texts with equal runs) and the keys of its ``bands``; texts without words have none."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, weights, first = weighted_runs(batch["text"], idf)
            filled = np.flatnonzero(np.diff(first))
            picked = samples(runs, weights, first, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            for i in range(ROWS):
                bands[filled] = mix(bands[filled] * np.uint64(31) + picked[:, :, i])
            same = np.zeros((batch.num_rows, 2), np.uint64)
            if len(filled):
                content = mix(runs * np.uint64(3) + weights.view(np.uint32))
                same[filled, 0] = np.add.reduceat(content, first[filled])
                same[filled, 1] = np.add.reduceat(mix(content), first[filled])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x.tobytes() for x in same], pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).reshape(-1)), BANDS).cast(pa.list_(pa.int64()))],
                ["doc_id", "same", "bands"])

    return texts.mapInArrow(sign, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, same binary, bands array<long>")


def bucket_members(signed: DataFrame) -> DataFrame:
    """(bucket, doc_id, size, weight) of texts that share a band; ``weight`` adds up the sizes of a text's buckets.

    The original of a group of edited copies shares more bands with them than
    they share with each other, so it has the greatest weight.
    """
    places = signed.select("doc_id", F.posexplode("bands").alias("band", "key")).select("doc_id", F.xxhash64("band", "key").alias("bucket"))
    sizes = places.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    held = materialize(join_groups(places, sizes, ["bucket"], "inner"), "buckets")
    return materialize(held.join(held.groupBy("doc_id").agg(F.sum("size").alias("weight")), "doc_id"), "bucket-members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) to compare first: all of a small bucket, and each text of a larger one with its weightiest."""
    small = members.filter(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.array_sort(F.collect_set("doc_id")).alias("ids"))
    pairs = small.select("ids", F.posexplode("ids").alias("i", "a")).select("a", F.explode(F.slice("ids", F.col("i") + 2, SMALL_BUCKET)).alias("b"))
    large = members.filter(F.col("size") > SMALL_BUCKET)
    return pairs.union(led(large)).distinct()


def led(members: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each bucket's weightiest text with all its members."""
    leaders = members.groupBy("bucket").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("leader"))
    return join_groups(members, leaders, ["bucket"], "inner").filter("doc_id != leader").select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))


def apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of large buckets whose texts are not all joined yet, with their ``root``; ``rest`` marks those outside the largest part."""
    roots = components(links).withColumnRenamed("node", "doc_id")
    rooted = members.filter(F.col("size") > SMALL_BUCKET).join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    parts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = parts.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    return materialize(join_groups(rooted, largest.drop("parts"), ["bucket"], "inner").withColumn("rest", F.col("root") != F.col("main")).drop("main"), "apart")


def links_of_rest(members: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Links that join texts of a bucket that are not joined yet: the ``rest`` is compared with all others.

    The rest is dealt into blocks, and all members into shares, by the length of
    their texts.  Each task compares one block with one share, so no bucket has
    to fit into a task.  It returns a link only if that joins texts which its
    other links leave apart: fewer links than texts, however many are similar.
    """
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, roots = table["doc_id"].to_pylist(), np.unique(table["root"].to_pylist(), return_inverse=True)[1]
        rest = table["rest"].to_numpy()
        runs, weights, first = weighted_runs(table["text"].combine_chunks(), idf)
        owners = np.repeat(np.arange(len(ids)), np.diff(first))
        totals = np.bincount(owners, weights, len(ids))
        order = np.argsort(runs, kind="stable")
        postings, held, by = runs[order], weights[order], owners[order]
        rows, above = [], list(range(len(table)))

        def top(part: int) -> int:
            while above[part] != part:
                above[part] = part = above[above[part]]
            return part

        for i in np.flatnonzero(rest):
            own, own_weights = runs[first[i]:first[i + 1]], weights[first[i]:first[i + 1]]
            low, high = np.searchsorted(postings, own, "left"), np.searchsorted(postings, own, "right")
            sizes = high - low
            at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
            shared = np.bincount(by[at], np.minimum(held[at], np.repeat(own_weights, sizes)), len(ids))
            score = shared / (totals + totals[i] - shared)
            for k in np.flatnonzero((score >= similarity) & (roots != roots[i])):
                one, other = top(roots[i]), top(roots[k])
                if one == other:
                    continue
                above[one] = other
                rows.append({"a": min(ids[i], ids[k]), "b": max(ids[i], ids[k]), "similarity": float(score[k])})
        kind = table.schema.field("doc_id").type
        return pa.Table.from_pylist(rows, pa.schema([("a", kind), ("b", kind), ("similarity", pa.float64())]))

    def parts(rows: str) -> Column:
        chosen = lambda value: F.sum(F.when(F.expr(rows), value))
        return F.ceil(F.greatest(F.lit(1), chosen(F.length("text")) / TASK_CHARACTERS, chosen(F.lit(1)) / TASK_TEXTS))

    kind = members.schema["doc_id"].dataType.simpleString()
    read = members.join(texts, "doc_id")
    dealt = join_groups(members, read.groupBy("bucket").agg(parts("rest").alias("blocks"), parts("true").alias("shares")), ["bucket"], "inner").withColumns({
        "block": F.pmod(F.xxhash64("doc_id"), "blocks"), "share": F.pmod(F.xxhash64("doc_id", F.lit(1)), "shares")})
    every = lambda number: F.sequence(F.lit(0).cast("long"), F.col(number) - 1)
    # A text of the rest is needed in all shares of its own block, and like any other in its own share of all blocks.
    own = dealt.filter("rest").select("bucket", "doc_id", "root", F.lit(True).alias("rest"), "block", F.explode(every("shares")).alias("share"))
    other = dealt.select("bucket", "doc_id", "root", F.lit(False).alias("rest"), F.explode(every("blocks")).alias("block"), "share")
    placed = own.union(other).groupBy("bucket", "block", "share", "doc_id", "root").agg(F.max("rest").alias("rest"))
    return placed.join(texts, "doc_id").groupBy("bucket", "block", "share").applyInArrow(compare, f"a {kind}, b {kind}, similarity double")


def verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose whole texts have at least the given weighted Jaccard similarity."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(texts.join(needed, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "candidate-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_b"):
            leaders = batch["text_a"].dictionary_encode()
            left, right = weighted_runs(leaders.dictionary, idf), weighted_runs(batch["text_b"], idf)
            scores = [jaccard(left, a, right, b) for b, a in enumerate(leaders.indices.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(scores, pa.float64())], ["a", "b", "similarity"])

    named = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b")
    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(compare, f"a {kind}, b {kind}, similarity double").filter(F.col("similarity") >= similarity)


def jaccard(left: tuple, a: int, right: tuple, b: int) -> float:
    """Weighted Jaccard similarity of one text on the left and one on the right."""
    (runs_a, weights_a, first_a), (runs_b, weights_b, first_b) = left, right
    own_a, own_b = slice(first_a[a], first_a[a + 1]), slice(first_b[b], first_b[b + 1])
    _, i, j = np.intersect1d(runs_a[own_a], runs_b[own_b], assume_unique=True, return_indices=True)
    shared = np.minimum(weights_a[own_a][i], weights_b[own_b][j]).sum(dtype=np.float64)
    total = weights_a[own_a].sum(dtype=np.float64) + weights_b[own_b].sum(dtype=np.float64) - shared
    return float(shared / total) if total else 0.0


def all_links(members: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Verified links (``a``, ``b``) that join all similar texts of each bucket, directly or through others."""
    links = materialize(verified(candidate_pairs(members), texts, idf, similarity), "verified")
    left = apart(members, links)
    if left.isEmpty():
        return links
    needed = texts.join(left.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    more = links_of_rest(left, materialize(needed, "texts-apart"), idf, similarity)
    return materialize(links.union(more).dropDuplicates(["a", "b"]), "verified")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts that are near copies of each other, directly or through others.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id of
    its group, its own if it has no copies) and ``n_links`` (links to other texts
    that were verified to join the group, where texts with equal words count as
    one).  Case, punctuation
    and white space don't count.  Texts without words, null and empty ones too,
    form one group.  Ids are expected to be unique; rows that repeat an id with
    other words are grouped by the words of each.  Other columns are ignored.
    """
    texts = texts_of(docs, id_column, text_column)
    idf = weights_of(document_frequencies(texts))
    signed = materialize(signatures(texts, idf), "signatures")
    # Equal texts are one from here on, whatever their number.
    distinct = materialize(signed.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("bands").alias("bands")), "distinct-texts")
    worded = distinct.filter(F.col("same") != F.lit(bytes(16))).select(F.col("first").alias("doc_id"), "bands")
    links = all_links(bucket_members(worded), texts, idf, similarity)
    degrees = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("n_links"))
    roots = components(links).withColumnRenamed("node", "first")
    classes = distinct.select("same", "first").join(roots, "first", "left").join(degrees, "first", "left").select(
        "same", F.coalesce("root", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return join_groups(signed.select("doc_id", "same"), classes, ["same"]).select("doc_id", "class_id", "n_links")
