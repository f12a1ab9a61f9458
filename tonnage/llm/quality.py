"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL updates.

Features are single words and word pairs, hashed into a fixed number of
weights.  Runs of punctuation are words too, and a word that repeats the one
before it becomes one common mark, so that stuttering text looks alike
whatever it repeats.  Parts of the sample are trained in parallel and their
weights averaged; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tonnage.llm.tables import texts_of
from tonnage.llm.words import counted, text_slices, word_hashes, word_runs

BITS = 18
#: Labelled rows used for training, about; more are thinned out evenly by a hash of their id.
SAMPLE_ROWS = 16_000
#: Rows that one task trains on, about.
PART_ROWS = 4_000
#: Training passes over its rows until it has made so many updates.
UPDATES = 16_000
#: Value of the bias feature.
BIAS = 0.3
REPEAT = np.uint64(0x51ED270B0F9F5D41)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight indices, values and ``first`` array of the texts' n-grams; each text's values have length 1."""
    words, first = word_hashes(texts, symbols=True)
    repeats = np.flatnonzero(words[1:] == words[:-1]) + 1
    words[np.setdiff1d(repeats, first)] = REPEAT
    pairs, pairs_first = word_runs(words, first, 2)
    single, n_single, at_single = counted(words, first)
    double, n_double, at_double = counted(pairs + np.uint64(1), pairs_first)
    index = np.concatenate([single, double]) >> np.uint64(52 - BITS)
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(at)) for at in (at_single, at_double)])
    values = np.log1p(np.concatenate([n_single, n_double]))
    order = np.argsort(owner, kind="stable")
    norms = np.sqrt(np.bincount(owner, values * values, len(texts)))
    return index[order].astype(np.int64), (values / norms[owner])[order], at_single + at_double


def train(examples: pa.Table, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Follow the regularised leader over the rows (``text``, ``label``) in order, several times.

    Returns the weights, the last of them the bias.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    rows = []
    for batch in text_slices(iter(examples.to_batches())):
        index, values, first = features(batch["text"])
        for i, label in enumerate(batch["label"].to_pylist()):
            own = slice(first[i], first[i + 1])
            at, place = np.unique(np.append(index[own], 1 << BITS), return_inverse=True)
            rows.append((at, np.bincount(place, np.append(values[own], BIAS)), label))
    # Both labels count alike in total, however rare one is.
    share = np.bincount([label for *_, label in rows], minlength=2) / max(1, len(rows))
    for _ in range(-(-UPDATES // max(1, len(rows)))):
        for at, x, label in rows:
            w = weights(at)
            g = (_sigmoid(w @ x) - label) / (2 * share[label]) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(np.arange(len(z)))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, rows: int, learn: Column) -> DataFrame:
    """About ``rows`` labelled documents (``doc_id``, ``text``, ``label``) of those that ``learn`` admits, thinned evenly by id."""
    known = labels.filter(learn & F.col(label_column).isNotNull()).select("doc_id", F.col(label_column).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    return texts_of(docs).join(known.dropDuplicates(["doc_id"]), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", learn: Column | None = None,
                sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Train on a bounded sample of the labelled rows that ``learn`` (a condition on ``doc_id``) admits."""
    sample = labelled_sample(docs, labels, label_column, sample_rows, F.lit(True) if learn is None else learn)
    parts = max(1, round(min(sample_rows, labels.count()) / PART_ROWS))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights = train(table.take(np.random.default_rng(0).permutation(len(table))))
        return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part")
    trained = sample.select("doc_id", "text", "label", part).groupBy("part").applyInArrow(fit, "weights binary").collect()
    if not trained:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.mean([np.frombuffer(row.weights, np.float32) for row in trained], axis=0)


def score_quality(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` from 0 to 1, higher for better text.

    A null or empty text has no features and gets the score of the bias alone;
    repeated rows get equal scores; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            index, values, first = features(batch["text"])
            sums = np.concatenate(([0.0], np.cumsum(weights[index] * values)))
            logits = sums[first[1:]] - sums[first[:-1]] + BIAS * weights[-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_sigmoid(logits))], ["doc_id", "score"])

    texts = texts_of(docs, id_column, text_column)
    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
