"""Cut texts for fill-in-the-middle training.

A text is cut in two places, and its parts are put in an order that shows a
model the text around the middle before the middle.  Cuts are found on UTF-8
bytes.  A sparse index of the characters that take several bytes, with the
bytes they take beyond one, converts between bytes and characters; what lies
between them needs arithmetic only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tonnage.llm.words import text_slices

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Characters:
    """Converts between places in UTF-8 data in bytes and in characters."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.characters = self.bytes - self.excess[:-1]

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many characters stand before a byte that begins one, or before the end."""
        return byte - self.excess[np.searchsorted(self.bytes, byte)]

    def byte_of(self, character: np.ndarray) -> np.ndarray:
        """The byte at which a character begins."""
        return character + self.excess[np.searchsorted(self.characters, character)]


class Units:
    """Places between the units of each text: characters, or words with the white space before them.

    White space at the end of a text is a unit of its own.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, characters: Characters, by_word: bool):
        self.offsets, self.characters, self.by_word = offsets, characters, by_word
        if not by_word:
            self.counts = np.diff(characters.before(offsets))
            return
        space = _SPACE[data]
        last = np.append(space[1:], True)
        filled = offsets[1:][np.diff(offsets) > 0] - 1
        last[filled] = True
        self.ends = np.flatnonzero(~space & last) + 1
        self.first = np.searchsorted(self.ends, offsets, side="right")
        self.counts = np.diff(self.first)
        self.counts[np.diff(offsets) > 0] += space[filled]

    def cut(self, after: np.ndarray) -> np.ndarray:
        """The byte after so many units of each text."""
        if not self.by_word:
            return self.characters.byte_of(self.characters.before(self.offsets[:-1]) + after)
        ends = np.append(self.ends, 0)[np.minimum(self.first[:-1] + after - 1, len(self.ends))]
        return np.where(after == 0, self.offsets[:-1], np.where(after > np.diff(self.first), self.offsets[1:], ends))


def draws(seed: int, id_column: str) -> Column:
    """Four numbers below 2**32 that follow from the seed and the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, by_word: bool = True,
                   markers: tuple[str, str, str] = MARKERS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rearrange ``percent`` of 100 texts, ``suffix_first`` of 100 among them with the suffix first.

    Returns one row per input row: ``doc_id``, ``n`` (units of the text),
    ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  Forms and cuts follow from
    seed and id, so rows that repeat an id are treated alike.  Texts that hold a
    marker, and empty and null ones, stay plain; a null text becomes an empty
    one.  Other columns are ignored.
    """
    p, s, m = (x.encode() for x in markers)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            whole = (texts.buffers()[2] or pa.py_buffer(b""))[int(offsets[0]):int(offsets[-1])]
            data, offsets = np.frombuffer(whole, np.uint8), offsets - offsets[0]
            characters = Characters(data)
            units = Units(data, offsets, characters, by_word)
            h = batch["draws"].flatten().to_numpy().reshape(-1, 4)
            marked = reduce(pc.or_, (pc.match_substring(texts, x) for x in markers)).to_numpy(zero_copy_only=False)
            plain = (np.diff(offsets) == 0) | marked | (h[:, 2] % 100 >= percent)
            sides = np.sort(h[:, :2] % (units.counts[:, None] + 1), axis=1)
            cuts = np.stack([offsets[:-1], units.cut(sides[:, 0]), units.cut(sides[:, 1]), offsets[1:]], axis=1)
            sizes = np.diff(characters.before(cuts), axis=1)
            suffix_leads = h[:, 3] % 100 < suffix_first
            raw, outputs = memoryview(whole), []
            for (a, b, c, d), as_is, leads in zip(cuts.tolist(), plain.tolist(), suffix_leads.tolist()):
                if as_is:
                    outputs.append(bytes(raw[a:d]))
                elif leads:
                    outputs.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
                else:
                    outputs.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(units.counts.astype(np.int64)),
                pa.array(np.where(plain, "plain", np.where(suffix_leads, "spm", "psm")).tolist(), pa.string()),
                pa.array(sizes[:, 0].astype(np.int64), mask=plain), pa.array(sizes[:, 1].astype(np.int64), mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), draws(seed, id_column).alias("draws"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The exact text that was rearranged, from the output and its form."""
    parts = F.split(output, "|".join(map(re.escape, markers)))
    pick = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(form == "psm", pick(1, 3, 2)).when(form == "spm", pick(2, 3, 1)).otherwise(output)
