"""Compare how often the sources of a language use its terms.

The first pass over the texts counts exactly in how many documents each term
occurs and keeps the frequent ones.  They are put into minimal perfect hashes:
shards that give each term a slot of its own, and hold the term to verify a
word against.  The second pass counts the terms in dense arrays, one per group
and shard.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tonnage.llm.tables import join_groups
from tonnage.llm.words import letter_runs, mix, text_slices
from tonnage.operators.joins import broadcast_if_small
from tonnage.sinks.storage import materialize

#: Terms are runs of ASCII letters and characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A term is kept if so many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Occurrences added to each term's count, and what all shares of a group add up to.
PRIOR, WHOLE = 5, 1_000_000_000
#: Terms that a source uses more than its language, listed per source.
TOP = 50
#: Terms of a shard, on average, and terms that tasks hold at once; if there are more, the texts are read again for the rest.
SHARD_TERMS, TERMS_AT_ONCE = 1 << 10, 1 << 21
#: Distinct terms, and bytes of counts, that a task gathers before it passes them on.
GATHERED_TERMS, GATHERED_BYTES = 1 << 20, 1 << 27
#: Sources that are compared with each other in one task.
SOURCES_AT_ONCE = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def frequent_terms(texts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term) of all terms that at least so many documents of the language hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in text_slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
                held[lang].update(set(TERM.findall(text.as_py().lower())))
            if sum(map(len, held.values())) > GATHERED_TERMS:
                yield from listed(held)
                held.clear()
        yield from listed(held)

    def listed(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, terms in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                                              pa.array(list(terms.values()), pa.int64())], ["lang", "term", "n"])

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_documents).select("lang", "term")


def slots_of(hashes: np.ndarray, moves: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The slot below ``size`` that a hash moved so many steps falls into."""
    return (mix(hashes + moves.astype(np.uint64) * _STEP) % np.asarray(size, np.uint64)).astype(np.int64)


def buckets_in(size: np.ndarray | int) -> np.ndarray | int:
    """How many buckets share the slots of a shard."""
    return size // 4 + 1


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each hash a slot of its own among as many slots as hashes.

    Hashes are put into buckets, and each bucket is moved until its slots are
    free.  Returns the ``moves`` of the buckets and the slot of each hash.
    """
    size = len(hashes)
    if len(np.unique(hashes)) < size:
        raise ValueError("two terms have the same 64-bit hash")
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets_in(size))).astype(np.int64)
    moves, taken, slots = np.zeros(buckets_in(size), np.uint32), np.zeros(size, bool), np.empty(size, np.int64)
    order = np.argsort(bucket, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(moves)))[:-1])
    for number in sorted(range(len(moves)), key=lambda i: -len(members[i])):
        own, first = members[number], 0
        while len(own):
            tried = slots_of(hashes[own][:, None], np.arange(first, first + 64)[None, :], size)
            apart = np.sort(tried, axis=0)
            free = ~taken[tried].any(axis=0) & (apart[1:] != apart[:-1]).all(axis=0)
            if free.any():
                chosen = int(free.argmax())
                moves[number], slots[own] = first + chosen, tried[:, chosen]
                taken[tried[:, chosen]] = True
                break
            first += 64
    return moves, slots


def sharded_hashes(terms: DataFrame) -> DataFrame:
    """(lang, shards, shard, moves, terms): perfect hashes of each language's terms, listed by slot."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(letter_runs(batch["term"], LETTERS)[3].view(np.int64))], ["lang", "term", "hash"])

    def build(group: pd.DataFrame) -> pd.DataFrame:
        moves, slots = perfect_hash(group["hash"].to_numpy().view(np.uint64))
        placed = group["term"].to_numpy()[np.argsort(slots)]
        return pd.DataFrame([(group["lang"].iloc[0], group["shards"].iloc[0], group["shard"].iloc[0], moves.tobytes(), placed.tolist())])

    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))
    keyed = terms.mapInArrow(hashed, "lang string, term string, hash long").join(broadcast_if_small(sizes), "lang")
    return keyed.withColumn("shard", F.pmod("hash", "shards")).groupBy("lang", "shard").applyInPandas(
        build, "lang string, shards long, shard long, moves binary, terms array<string>")


class Slots:
    """Finds the slots of words in some shards."""

    def __init__(self, shards: list):
        shards = sorted(shards, key=lambda shard: (shard.lang, shard.shard))
        sizes = np.array([len(shard.terms) for shard in shards], np.int64)
        moves = [np.frombuffer(shard.moves, np.uint32) for shard in shards]
        self.shards, self.sizes, self.moves = [(shard.lang, shard.shard) for shard in shards], sizes, np.concatenate(moves)
        self.first_move = np.cumsum([0, *map(len, moves)])
        self.first_slot = np.concatenate(([0], np.cumsum(sizes)))
        terms = [term.encode() for shard in shards for term in shard.terms]
        self.letters = np.frombuffer(b"".join(terms), np.uint8)
        self.first_letter = np.concatenate(([0], np.cumsum([len(term) for term in terms]))).astype(np.int64)
        #: Per language, which of its shards are here.
        self.places = {shard.lang: np.full(shard.shards, -1) for shard in shards}
        for i, (lang, shard) in enumerate(self.shards):
            self.places[lang][shard] = i

    def find(self, lang: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The slots of those words that are terms of the language; others have none."""
        places = self.places.get(lang)
        if places is None:
            return np.zeros(0, np.int64)
        shard = places[hashes.view(np.int64) % len(places)]
        here = shard >= 0
        shard, starts, ends, hashes = shard[here], starts[here], ends[here], hashes[here]
        bucket = ((hashes >> np.uint64(32)) % buckets_in(self.sizes)[shard].astype(np.uint64)).astype(np.int64)
        slot = self.first_slot[shard] + slots_of(hashes, self.moves[self.first_move[shard] + bucket], self.sizes[shard])
        begins, lengths = self.first_letter[slot], ends - starts
        alike = self.first_letter[slot + 1] - begins == lengths
        slot, starts, begins, lengths = slot[alike], starts[alike], begins[alike], lengths[alike]
        if not len(slot):
            return slot
        edges = np.cumsum(lengths) - lengths
        inside = np.arange(lengths.sum()) - np.repeat(edges, lengths)
        same = data[np.repeat(starts, lengths) + inside] == self.letters[np.repeat(begins, lengths) + inside]
        return slot[np.logical_and.reduceat(same, edges)]


def term_counts(texts: DataFrame, slots: Slots) -> DataFrame:
    """(lang, source, shard, counts): occurrences per slot, in parts that have yet to be added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], np.ndarray] = {}
        for batch in text_slices(batches):
            data, starts, ends, hashes, first = letter_runs(batch["text"], LETTERS)
            groups = defaultdict(list)
            for i, group in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
                groups[group].append(i)
            for (lang, source), own in groups.items():
                if lang not in slots.places:
                    continue
                words = np.concatenate([np.arange(first[i], first[i + 1]) for i in own])
                if (lang, source) not in held:
                    if sum(x.nbytes for x in held.values()) > GATHERED_BYTES:
                        yield from listed(held)
                        held.clear()
                    held[lang, source] = np.zeros(np.subtract(*span(lang)[::-1]), np.int64)
                np.add.at(held[lang, source], slots.find(lang, data, starts[words], ends[words], hashes[words]) - span(lang)[0], 1)
        yield from listed(held)

    def span(lang: str) -> tuple[int, int]:
        here = slots.places[lang][slots.places[lang] >= 0]
        return slots.first_slot[here.min()], slots.first_slot[here.max() + 1]

    def listed(held: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            here = [i for i in slots.places[lang] if i >= 0]
            parts = [counts[slots.first_slot[i] - span(lang)[0]:slots.first_slot[i + 1] - span(lang)[0]] for i in here]
            rows = [(slots.shards[i][1], part.tobytes()) for i, part in zip(here, parts) if part.any()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array([source] * len(rows), pa.string()),
                                              pa.array([shard for shard, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())],
                                             ["lang", "source", "shard", "counts"])

    return texts.mapInArrow(count, "lang string, source string, shard long, counts binary")


def added(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Add up the ``counts`` of equal keys slot by slot, and give their ``total``; one sum is in memory at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        for batch in batches:
            done = []
            for *key, part in zip(*(batch[name].to_pylist() for name in keys), batch["counts"]):
                part = np.frombuffer(part.as_py(), np.int64)
                if key == current:
                    counts = counts + part
                else:
                    done += [(*current, counts)] if current else []
                    current, counts = key, part
            yield listed(done)
        yield listed([(*current, counts)] if current else [])

    def listed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([row[-1].tobytes() for row in rows], pa.binary()),
                                           pa.array([int(row[-1].sum()) for row in rows], pa.int64())], [*keys, "counts", "total"])

    kinds = [pa.int64() if key == "shard" else pa.string() for key in keys]
    schema = ", ".join(f"{key} {'long' if key == 'shard' else 'string'}" for key in keys)
    return parts.select(*keys, "counts").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(add, f"{schema}, counts binary, total long")


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + WHOLE * (counts + PRIOR) // whole``, exactly, for wholes up to 9e15: a long division in three steps."""
    rest, share = counts + PRIOR, np.zeros(np.broadcast(counts, whole).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def source_distances(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, a, b, value): how far the shares of two sources lie apart, over all terms.

    ``groups`` has a row per source and shard.  The sources of a language are
    dealt into blocks, and each task compares two blocks in one shard.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        size = max(map(len, group["counts"])) // 8
        counts = np.stack([np.frombuffer(x, np.int64) if len(x) else np.zeros(size, np.int64) for x in group["counts"]])
        share = shares(counts, group["whole"].to_numpy()[:, None])
        names, blocks = group["source"].to_numpy(), group["block"].to_numpy()
        within = group["low"].iloc[0] == group["high"].iloc[0]
        rows = []
        for i, name in enumerate(names):
            others = np.arange(i + 1, len(names)) if within else np.flatnonzero(blocks > blocks[i])
            rows += zip([name] * len(others), names[others], np.abs(share[others] - share[i]).sum(axis=1))
        out = pd.DataFrame(rows, columns=["a", "b", "value"])
        out.insert(0, "lang", group["lang"].iloc[0])
        return out

    blocks = sizes.select("lang", F.ceil(F.col("sources") / SOURCES_AT_ONCE).alias("blocks"))
    dealt = groups.join(broadcast_if_small(blocks), "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    parts = met.select("lang", "source", "shard", "counts", "whole", "block", "low", "high").groupBy("lang", "shard", "low", "high").applyInPandas(
        compare, "lang string, a string, b string, value long")
    return parts.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "value").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))


def telling_terms(groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): the terms of each shard that a source uses most above its language, ties included."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, source, counts, whole, all_counts, all_whole, terms in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.frombuffer(counts, np.int64)
                value = shares(counts, np.int64(whole)) - shares(np.frombuffer(all_counts, np.int64), np.int64(all_whole))
                value[counts == 0] = 0
                least = max(1, np.partition(value, -top)[-top]) if len(value) > top else 1
                rows += [(lang, source, terms[i], int(value[i])) for i in np.flatnonzero(value >= least)]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "item", "value"), row)) for row in rows], schema)

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    return groups.select("lang", "source", "counts", "whole", "all_counts", "all_whole", "terms").mapInArrow(
        choose, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """Compare the sources of each language by the shares of its frequent terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has a row for each other source of the language, the farthest first.
    Part ``term`` lists the terms that the source uses above the language's
    share, ``top`` at most.  A language without frequent terms has distances of
    0.  Every row counts, repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    groups = materialize(texts.select("lang", "source").distinct(), "sources")
    shards = materialize(sharded_hashes(materialize(frequent_terms(texts, least_documents), "frequent-terms")), "term-shards")
    sizes = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))

    rounds = -(-(sizes.agg(F.sum("terms")).first()[0] or 0) // TERMS_AT_ONCE)
    parts = spark.createDataFrame([], "lang string, source string, shard long, counts binary")
    for number in range(rounds):
        held = shards.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == number).collect()
        if held:
            parts = parts.union(term_counts(texts, Slots(held)))
    counts = materialize(added(parts, ["lang", "source", "shard"]), "source-counts")
    whole = F.coalesce(F.sum("total"), F.lit(0)) + PRIOR * F.first("terms")
    of_lang = materialize(added(counts, ["lang", "shard"]), "language-counts")
    lang_whole = of_lang.join(sizes, "lang").groupBy("lang").agg(whole.alias("all_whole"))
    source_whole = groups.join(sizes, "lang").join(counts.select("lang", "source", "total"), ["lang", "source"], "left").groupBy(
        "lang", "source").agg(whole.alias("whole"))

    filled = source_whole.join(shards.select("lang", "shard"), "lang").join(
        counts.drop("total"), ["lang", "source", "shard"], "left").withColumn("counts", F.coalesce("counts", F.lit(b"")))
    distances = source_distances(filled, groups.groupBy("lang").agg(F.count("*").alias("sources")))
    both = distances.union(distances.select("lang", F.col("b"), F.col("a"), "value")).toDF("lang", "source", "item", "value")
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source != item")
    pairs = others.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    lang_counts = of_lang.select("lang", "shard", F.col("counts").alias("all_counts")).join(lang_whole, "lang").join(
        shards.select("lang", "shard", "terms"), ["lang", "shard"])
    used = join_groups(counts.join(source_whole, ["lang", "source"]), lang_counts, ["lang", "shard"], "inner")
    terms = telling_terms(used, top).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.union(terms).withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top))
