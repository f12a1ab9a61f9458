"""Toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over the terms that tell the labels
apart: words, the beginnings of words, which stand for their stems, and
repeated ones of either.  The nearest examples by cosine are found exactly with a block-max
index: examples lie in blocks, each term keeps its largest weight per block,
and blocks whose bound can't reach the nearest examples so far are skipped.
Votes weighted by similarity are mapped to the share of toxic examples with
such votes, and the neighbours are kept as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tonnage.llm.quality import labelled_sample
from tonnage.llm.tables import texts_of
from tonnage.llm.words import counted, mix, text_slices, word_hashes, word_runs
from tonnage.sinks.storage import materialize

#: Labelled rows used as examples, about; more are thinned out evenly by a hash of their id.
SAMPLE_ROWS = 6_000
NEIGHBOURS = 15
BLOCK = 32
#: Bytes of a word that count as its stem.
STEMS = (4, 5, 6, 7)
#: A term that occurs so often in a text counts once more each time.
REPEATS = (2, 4, 8)
#: A term tells the labels apart if its log-likelihood ratio (Dunning, 1993) is beyond what chance gives among millions of terms.
LEAST_RATIO = 36.0
#: Similarity that a vote needs to count in full: few or distant neighbours give a low one.
DOUBT = 2.0


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text as hashes, and their ``first`` array."""
    found, owners = [], []
    for stem in (None, *STEMS):
        hashes, counts, first = counted(*word_hashes(texts, stem=stem))
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        for level, least in enumerate((1, *REPEATS)):
            often = counts >= least
            found.append(mix(hashes[often] * np.uint64(64) + np.uint64((stem or 0) * 8 + level)) >> np.uint64(1))
            owners.append(owner[often])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


@dataclass
class ExampleIndex:
    """Examples by block; the sizes follow from ``SAMPLE_ROWS``."""

    terms: np.ndarray  # sorted hashes
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # term x example
    largest: np.ndarray  # term x block
    shares: np.ndarray  # toxic share by tenth of the vote
    prior: float  # toxic share of examples without any of the terms

    def vectors(self, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit vectors of the texts that hold any of the terms, and the texts' numbers."""
        at = np.searchsorted(self.terms, terms)
        known = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms) if len(self.terms) else np.zeros(0, int)
        texts, row = np.unique(np.searchsorted(first, known, side="right") - 1, return_inverse=True)
        out = np.zeros((len(texts), len(self.terms)))
        out[row, at[known]] = self.idf[at[known]]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12), texts

    def nearest(self, vector: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples (places, similarities), nearest first; ties go to the first example."""
        used = np.flatnonzero(vector)
        bounds = vector[used] @ self.largest[used]
        places, found = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < found[-1]:
                break
            own = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
            own = own[own != skip]
            near = vector[used] @ self.weights[np.ix_(used, own)]
            places, found = np.concatenate([places, own[near > 0]]), np.concatenate([found, near[near > 0]])
            order = np.lexsort((places, -found))[:NEIGHBOURS]
            places, found = places[order], found[order]
        return places, found

    def vote(self, vector: np.ndarray, skip: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        places, near = self.nearest(vector, skip)
        return float(near @ self.labels[places] / (near.sum() + DOUBT)), places, near

    def calibrated(self, vote: float) -> float:
        return float(np.interp(vote, (np.arange(10) + 0.5) / 10, self.shares))


def example_terms(sample: DataFrame) -> DataFrame:
    """The distinct terms of each example, and a few hashes that near copies share."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own, bounds = terms(batch["text"])
            runs, first = word_runs(*word_hashes(batch["text"]), 5)
            marks = [[int(np.min(mix(runs[a:b] * np.uint64(m)) >> np.uint64(1))) for m in (3, 5, 7, 11)] if b > a else []
                     for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own.astype(np.int64))),
                 pa.array(marks, pa.list_(pa.int64()))],
                ["doc_id", "label", "terms", "marks"])

    return sample.mapInArrow(split, "doc_id long, label int, terms array<long>, marks array<long>")


def telling_terms(examples: DataFrame, n: int, toxic: int) -> DataFrame:
    """Terms that tell the labels apart, with ``df``, the number of examples that hold them."""
    held = examples.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"), F.sum("label").alias("hits"))
    df, hits = F.col("df"), F.col("hits")
    cells = [(hits, df * toxic), (df - hits, df * (n - toxic)), (toxic - hits, (n - df) * toxic), (n - df - toxic + hits, (n - df) * (n - toxic))]
    ratio = sum((F.when(seen > 0, 2 * seen * F.log(seen * n / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    return held.filter(ratio > LEAST_RATIO).select("term", "df")


def fit_examples(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", learn: Column | None = None,
                 sample_rows: int = SAMPLE_ROWS) -> ExampleIndex:
    """Index a bounded sample of the labelled rows that ``learn`` (a condition on ``doc_id``) admits.

    Near copies of an example already taken are left out, so that the terms of
    a text that was copied often don't seem to tell the labels apart.
    """
    sample = labelled_sample(docs, labels, label_column, sample_rows, F.lit(True) if learn is None else learn)
    examples = materialize(example_terms(sample.select("doc_id", "text", "label")), "examples")
    seen: set[int] = set()
    taken = {}
    for row in sorted(examples.select("doc_id", "label", "marks").collect()):
        if row.marks and not seen.intersection(row.marks):
            taken[row.doc_id] = row.label
        seen.update(row.marks)
    ids, label = np.array(list(taken), np.int64), np.array(list(taken.values()), float)
    own = examples.join(F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in taken], "doc_id long")), "doc_id")
    chosen = telling_terms(own, len(taken), int(label.sum())).toArrow().sort_by("term")
    found = own.select("doc_id", F.explode("terms").alias("term")).join(
        F.broadcast(docs.sparkSession.createDataFrame([(t,) for t in chosen["term"].to_pylist()], "term long")), "term")
    found = found.select("doc_id", "term").toArrow().sort_by([("doc_id", "ascending"), ("term", "ascending")])

    none = np.zeros(0)
    idf = np.log((len(ids) + 1) / (chosen["df"].to_numpy() + 1)) + 1
    index = ExampleIndex(chosen["term"].to_numpy().astype(np.uint64), idf, none, none, none, none, np.linspace(0.05, 0.95, 10), 0.0)
    first = np.searchsorted(found["doc_id"].to_numpy(), np.append(ids, np.iinfo(np.int64).max))
    vectors, texts = index.vectors(found["term"].to_numpy().astype(np.uint64), first)
    # Examples with the same main term lie together, which keeps the bounds of blocks tight.
    order = np.lexsort((texts, vectors.argmax(axis=1) if len(texts) else texts, label[texts]))
    vectors, texts = vectors[order], texts[order]
    index.ids, index.labels, index.weights = ids[texts], label[texts], vectors.T.copy()
    index.largest = np.stack([index.weights[:, i:i + BLOCK].max(axis=1) for i in range(0, len(texts), BLOCK)] or [np.zeros(len(index.terms))], axis=1)
    rest = np.setdiff1d(np.arange(len(label)), texts)
    index.prior = float((label[rest].sum() + 0.01) / (len(rest) + 1))
    if len(texts):
        votes = np.array([index.vote(vector, skip=i)[0] for i, vector in enumerate(vectors)])
        tenth = np.minimum((votes * 10).astype(int), 9)
        total, hits = np.bincount(tenth, minlength=10), np.bincount(tenth, index.labels, 10)
        index.shares = np.maximum.accumulate((hits + (np.arange(10) + 0.5) / 10) / (total + 1))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text by its nearest examples.

    Returns ``doc_id``, ``score`` from 0 to 1 (higher: more likely toxic),
    ``neighbours`` (ids of the nearest examples) and ``similarities``.  A text
    that shares no telling term with any example, an empty or null one too,
    has no neighbours and gets the toxic share of such examples.  Repeated
    rows get equal scores; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            vectors, texts = index.vectors(*terms(batch["text"]))
            scores = np.full(batch.num_rows, index.prior)
            ids: list = [[]] * batch.num_rows
            near: list = [[]] * batch.num_rows
            for text, vector in zip(texts, vectors):
                vote, places, similar = index.vote(vector)
                if len(places):
                    scores[text], ids[text], near[text] = index.calibrated(vote), index.ids[places].tolist(), similar.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array(ids, pa.list_(pa.int64())), pa.array(near, pa.list_(pa.float64()))],
                ["doc_id", "score", "neighbours", "similarities"])

    texts = texts_of(docs, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, score double, neighbours array<long>, similarities array<double>")
