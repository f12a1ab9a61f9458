"""Vectorised hashing of words and word runs over Arrow text columns.

Python tasks use these helpers to treat text as arrays of 64-bit numbers.
A word is a run of ASCII letters, digits and underscores and of any
characters beyond ASCII; case is folded.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, and hashed at once; both bound the memory of a task.
SLICE_BYTES, CHUNK_BYTES = 4 << 20, 1 << 20
#: Texts in a slice at most, so that a text's number fits in the upper bits of a sort key.
SLICE_TEXTS = 4096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)

_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 2
_KINDS[[c for c in range(128) if chr(c).isalnum() or chr(c) == "_"]] = 1
_KINDS[128:] = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that no slice holds much more text than ``SLICE_BYTES``, but for single long texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))
            stop = min(max(stop, start + 1), start + SLICE_TEXTS)
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.Array, symbols: bool = False, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the hashes of all words in order, and ``first``: the words of text
    ``i`` are ``hashes[first[i]:first[i + 1]]``.  With ``symbols``, runs of
    ASCII punctuation are words of their own.  With ``stem``, only so many
    bytes of each word count.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    kinds = _KINDS[data]
    if not symbols:
        kinds[kinds == 2] = 0
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:])
    edge[offsets[offsets < len(data)]] = True
    runs = np.flatnonzero(edge)
    is_word = kinds[runs] > 0
    hashes = mix(_run_hashes(data, runs, stem)[is_word])
    return hashes, np.searchsorted(runs[is_word], offsets)


def letter_runs(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the runs of ``letters`` (a flag for each byte) in every text, with only A to Z lower-cased.

    Returns ``data`` (the bytes of all texts), the runs' ``starts``, ``ends`` and
    ``hashes``, and ``first`` as ``word_hashes`` does.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = letters[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    edge[offsets[offsets < len(data)]] = True
    runs = np.flatnonzero(edge)
    is_word = inside[runs]
    starts, ends = runs[is_word], np.append(runs[1:], len(data))[is_word]
    return data, starts, ends, mix(_run_hashes(data, runs, None)[is_word]), np.searchsorted(starts, offsets)


def _run_hashes(data: np.ndarray, runs: np.ndarray, stem: int | None) -> np.ndarray:
    """A polynomial hash of each run of bytes, or of its first ones; ``runs`` are their starts."""
    ends = np.append(runs[1:], len(data))
    longest = int((ends - runs).max())
    powers = np.multiply.accumulate(np.full(longest, _MULTIPLIER))
    powers[stem:] *= np.uint64(stem is None)
    out = np.empty(len(runs), np.uint64)
    low = 0
    while low < len(runs):
        high = max(low + 1, int(np.searchsorted(ends, runs[low] + CHUNK_BYTES, side="right")))
        own, begin, end = runs[low:high], runs[low], ends[high - 1]
        places = np.arange(begin, end) - np.repeat(own, ends[low:high] - own)
        out[low:high] = np.add.reduceat(_LETTER[data[begin:end]] * powers[places], own - begin)
        low = high
    return out


def word_runs(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` consecutive words within each text.

    A shorter text that has words gives one hash, of all of them.  Returns the
    hashes and their ``first`` array, as ``word_hashes`` does.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    out_first = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], counts)
    left = np.repeat(first[1:], counts) - at
    total = words[at]
    for j in range(1, n):
        inside = left > j
        total = total * _MULTIPLIER + np.where(inside, words[np.where(inside, at + j, 0)], np.uint64(0))
    return mix(total), out_first


def counted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text with their counts: (52-bit hashes, counts, ``first`` array)."""
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((owner << np.uint64(52)) | (hashes >> np.uint64(12)))
    if not len(keys):
        return keys, np.zeros(0, np.int64), np.zeros(len(first), np.int64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    keys = keys[starts]
    counts = np.diff(np.append(starts, len(hashes)))
    bounds = np.searchsorted(keys >> np.uint64(52), np.arange(len(first), dtype=np.uint64))
    return keys & np.uint64((1 << 52) - 1), counts, bounds
