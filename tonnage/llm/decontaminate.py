"""Find benchmark items in training text, edited copies included.

Every three-word run of an item is a seed.  Where a text holds a seed, and
enough of the item's words for the score, the words around it are aligned with
the item (Smith and Waterman, 1981).  The score says how much of the item the
text holds, whatever was changed, left out or put in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tonnage.llm.tables import texts_of
from tonnage.llm.words import mix, text_slices, word_hashes, word_runs

RUN_WORDS = 3
#: Share of the best possible alignment score from which an item counts as contained.
SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Words of items that tasks hold at once; more items are searched for in several blocks.
BLOCK_WORDS = 2_000_000
#: Seeds found in texts, and words of their items, that are handled at once.
HITS = 1 << 20
#: Tells equal words of different texts apart.
OWNER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Items:
    """A block of benchmark items as word hashes."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    runs: np.ndarray  # all runs of the items, sorted
    item: np.ndarray  # and for each its item
    at: np.ndarray  # and its place in the item

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        words, first = word_hashes(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()))
        runs, runs_first = word_runs(words, first, RUN_WORDS)
        sizes = np.diff(runs_first)
        order = np.argsort(runs, kind="stable")
        at = np.arange(len(runs)) - np.repeat(runs_first[:-1], sizes)
        return cls(table["item_id"].to_pylist(), words, first, runs[order], np.repeat(np.arange(len(sizes)), sizes)[order], at[order])


class Lookup:
    """Find which of many hashes are in a sorted array; a bit table settles most of them."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.bits = max(16, int(len(hashes)).bit_length() + 5)
        self.table = np.zeros(1 << self.bits, bool)
        self.table[hashes >> np.uint64(64 - self.bits)] = True

    def places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the values that are present, and where their first equal is."""
        likely = np.flatnonzero(self.table[values >> np.uint64(64 - self.bits)])
        at = np.minimum(np.searchsorted(self.hashes, values[likely]), len(self.hashes) - 1)
        known = self.hashes[at] == values[likely] if len(self.hashes) else np.zeros(0, bool)
        return likely[known], at[known]


def numbered(sizes: np.ndarray) -> np.ndarray:
    """Count from 0 up to each of the sizes, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a list into parts whose sizes add up to ``HITS`` at most, but for single larger ones."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + HITS, side="right")))
        yield slice(start, stop)
        start = stop


def seeded_spots(items: Items, lookup: Lookup, words: np.ndarray, first: np.ndarray, score: float) -> np.ndarray:
    """Where items may lie in texts: distinct rows of text, item and place, the latter in lengths of the item.

    An alignment scores at most ``MATCH`` for each word of the item that the
    text holds, so spots in texts that hold too few of them are left out.
    """
    runs, runs_first = word_runs(words, first, RUN_WORDS)
    found, seed = lookup.places(runs)
    # Equal seeds of several items lie together.
    many = np.searchsorted(items.runs, runs[found], side="right") - seed
    sizes = np.diff(items.first)
    spots = [np.zeros((0, 3), int)]
    for part in portions(many):
        own = np.repeat(seed[part], many[part]) + numbered(many[part])
        at = np.repeat(found[part], many[part])
        text = np.searchsorted(runs_first, at, side="right") - 1
        begin = at - runs_first[text] - items.at[own]  # where the item would begin
        spots.append(np.unique(np.stack([text, items.item[own], begin // sizes[items.item[own]]], axis=1), axis=0))
    spots = np.unique(np.concatenate(spots), axis=0)

    pairs, pair = np.unique(spots[:, :2], axis=0, return_inverse=True)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    held = Lookup(np.unique(mix(words + owner * OWNER)))
    enough = np.zeros(len(pairs), bool)
    for part in portions(sizes[pairs[:, 1]]):
        text, item = pairs[part].T
        at = np.repeat(items.first[item], sizes[item]) + numbered(sizes[item])
        known, _ = held.places(mix(items.words[at] + np.repeat(text, sizes[item]).astype(np.uint64) * OWNER))
        shared = np.bincount(np.repeat(np.arange(len(item)), sizes[item])[known], minlength=len(item))
        enough[part] = shared / sizes[item] >= score
    return spots[enough[pair.reshape(-1)]]


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best local alignment of two word sequences: its score and where it ends in the text."""
    places = np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(text == word, MATCH, MISMATCH))
        # A gap in the item lowers the score by one for each word of the text that it skips.
        row = np.maximum.accumulate(row - places * GAP) + places * GAP
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
        above = row
    return best, end


def find_items(texts: DataFrame, items: Items, score: float) -> DataFrame:
    """Pairs of texts and items with the words of the text that hold the item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(items.runs)
        for batch in text_slices(batches):
            words, first = word_hashes(batch["text"])
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for t, i, n in seeded_spots(items, lookup, words, first, score).tolist():
                own, whole = items.words[items.first[i]:items.first[i + 1]], words[first[t]:first[t + 1]]
                low = max(0, (n - 1) * len(own))
                part = whole[low:(n + 3) * len(own)]
                if np.isin(own, part).sum() / len(own) < score:
                    continue
                reached, end = align(own, part)
                share = reached / (MATCH * len(own))
                if share >= score and share > best.get((t, i), (0.0,))[0]:
                    back, length = align(own[::-1], part[:end][::-1])
                    best[t, i] = share, low + end - length, low + end
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array([t for t, _ in keys], pa.int64())), pa.array([items.ids[i] for _, i in keys], pa.int64()),
                 *(pa.array([best[k][j] for k in keys], kind) for j, kind in enumerate((pa.float64(), pa.int64(), pa.int64())))],
                ["doc_id", "item_id", "score", "first_word", "end_word"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {kind}, item_id long, score double, first_word long, end_word long")


def contaminated(docs: DataFrame, benchmark: DataFrame, score: float = SCORE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy of one.

    Returns a row per pair: ``doc_id``, ``item_id``, ``score`` (1 for a whole,
    unchanged item) and the words ``first_word`` to ``end_word`` (exclusive) of
    the text.  Case and punctuation don't count.  Null or empty texts and items
    match nothing, and repeated rows give repeated pairs.  Other columns are
    ignored.  The benchmark is searched for in blocks of bounded size, each in
    one pass over the documents.
    """
    texts = texts_of(docs, id_column, text_column)
    items = benchmark.filter("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_WORDS)
    found = []
    for block in range(blocks):
        own = Items.of(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        found.append(find_items(texts, own, score))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
