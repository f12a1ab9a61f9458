"""Encode text to SentencePiece ids, and decode it, through a table of distinct chunks.

In the usual models no piece holds a whitespace marker after another
character, so merges never cross from one marked word into the next.  A task
therefore segments each distinct marked word once and joins the ids back by
position, which gives exactly what the library gives for the whole text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tonnage.llm.tables import texts_of
from tonnage.llm.words import text_slices

MARKER = "▁"
#: Chunks that a task keeps at most; beyond them it starts a new table.
TABLE_SIZE = 300_000
CHUNK = re.compile(" [ ]*[^ ]*")


class ChunkTable:
    """The ids of marked words, for one model.  A key is a marked word without its first marker."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        self.separable = (
            not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
            and self.processor.encode("a  b") == self.processor.encode("a") + self.processor.encode(" b")
        )
        self.begin = struct.pack("<I", self.processor.bos_id())
        self.end = struct.pack("<I", self.processor.eos_id())
        self._clear()

    def _clear(self) -> None:
        self.ids = {"": struct.pack("<I", self.processor.piece_to_id(MARKER))}
        self.altered: dict[str, str] = {}

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.ids))
        if len(self.ids) + len(new) > TABLE_SIZE:
            self._clear()
            new = list(words.difference(self.ids))
        found = self.processor.encode(new, num_threads=1)
        self.ids.update((word, struct.pack(f"<{len(ids)}I", *ids)) for word, ids in zip(new, found))
        decoded = self.processor.decode(found) if found else []
        self.altered.update((word, text) for word, text in zip(new, decoded) if word != text)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed ids with begin and end ids, and the decoded text, of each text."""
        if not self.separable:
            found = self.processor.encode(texts, add_bos=True, add_eos=True, num_threads=1)
            return [struct.pack(f"<{len(ids)}I", *ids) for ids in found], [self.processor.decode(ids) for ids in found]
        chunks = [_chunks(text) for text in texts]
        self._learn({word for words in chunks for word in words})
        ids = [b"".join([self.begin, *map(self.ids.__getitem__, words), self.end]) for words in chunks]
        if self.altered:
            return ids, [" ".join([self.altered.get(word, word) for word in words]) for words in chunks]
        return ids, [" ".join(words) for words in chunks]


def _chunks(text: str) -> list[str]:
    text = text.replace(MARKER, " ")
    if not text:
        return []
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [chunk[1:] for chunk in CHUNK.findall(" " + text)]


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    Returns one row per input row: ``doc_id``, ``ids`` (packed little-endian
    32-bit numbers, as token files hold them), ``n_tokens`` and ``decoded``.
    A null or empty text has only the begin and end ids; repeated rows are
    encoded alike; other columns are ignored.  The model file is read on the
    driver and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for batch in text_slices(batches):
            ids, decoded = table.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(decoded, pa.string())],
                ["doc_id", "ids", "n_tokens", "decoded"],
            )

    texts = texts_of(docs, id_column, text_column)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary, n_tokens long, decoded string")
