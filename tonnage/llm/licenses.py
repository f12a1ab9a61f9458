"""Find licences by a positional index of rare words.

Licence notices are indexed by their rarest words, as counted in the corpus.
Where a text holds such a word, the notice would begin at a certain place.
The notice's other words are looked up at their places relative to it, and its
key phrases must be there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tonnage.llm.tables import texts_of
from tonnage.llm.words import text_slices

#: Words in UTF-8: digits, small letters and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Notice:
    """Words by which texts name a licence.

    With ``keys`` the words may be edited as long as all key phrases remain.
    Without, they count only where they stand as they are.
    """

    label: str
    words: str
    keys: tuple[str, ...] = ()


#: Short phrases that name a licence.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: Notices that authors put into their works to grant a licence.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction including without limitation the rights to use copy "
           "modify merge publish distribute sublicense and or sell copies of the software",
           ("permission is hereby granted", "merge publish distribute sublicense")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           ("with or without fee is hereby granted",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met", ("in source and binary forms",)),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 "
           "of the license or any later version", ("gnu general public license", "version 2")),
    Notice("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 "
           "of the license or any later version", ("gnu general public license", "version 3")),
    Notice("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license", "version 2")),
    Notice("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license", "2 0")),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           ("creative commons attribution sharealike",)),
)
#: Rarest words of a notice by which edited copies are found.
SEEDS = 4
#: Words that edits may shift a notice's words by, and the weight of its words that a copy must hold.
SLACK, SIMILARITY = 4, 0.75


def words_of(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each text, with only A to Z lower-cased."""
    for text in texts.cast(pa.large_binary()):
        yield WORD.findall(text.as_py().lower())


def word_weights(texts: DataFrame, notices: tuple[Notice, ...]) -> dict[bytes, float]:
    """The inverse document frequency in all texts of each word that a notice holds."""
    wanted = {word.encode() for notice in notices for word in " ".join((notice.words, *notice.keys)).split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in text_slices(batches):
            held[b""] += batch.num_rows
            for words in words_of(batch["text"]):
                held.update(wanted.intersection(words))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    rows = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(row.word): row.n for row in rows}
    return {word: 1 + log((found.get(b"", 0) + 1) / (found.get(word, 0) + 1)) for word in wanted}


class Index:
    """Postings of the notices' rarest words: word to notice and place in it."""

    def __init__(self, notices: tuple[Notice, ...], weights: dict[bytes, float]):
        self.notices, self.weights = notices, weights
        self.words = [notice.words.encode().split() for notice in notices]
        self.keys = [[key.encode().split() for key in notice.keys] for notice in notices]
        self.postings = defaultdict(list)
        for number, words in enumerate(self.words):
            rarest = sorted(set(words), key=lambda word: (-weights[word], word))
            for word in rarest[:SEEDS if self.keys[number] else 1]:
                self.postings[word] += [(number, place) for place, other in enumerate(words) if other == word]

    def places(self, words: list[bytes]) -> list[dict]:
        """Where a text holds notices; of overlapping places of one notice only the most similar."""
        if self.postings.keys().isdisjoint(words):
            return []
        at = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.weights:
                at[word].append(i)
        starts = defaultdict(set)
        for word in self.postings.keys() & at.keys():
            for number, place in self.postings[word]:
                starts[number].update(i - place for i in at[word])
        return [found for number in sorted(starts) for found in self._verified(number, sorted(starts[number]), words, at)]

    def _verified(self, number: int, starts: list[int], words: list[bytes], at: dict[bytes, list[int]]) -> list[dict]:
        own, keys, label = self.words[number], self.keys[number], self.notices[number].label
        if not keys:
            return [{"label": label, "exact": True, "start": start, "stop": start + len(own), "score": 1.0}
                    for start in starts if start >= 0 and words[start:start + len(own)] == own]
        held = [[i for i in at.get(key[0], ()) if words[i:i + len(key)] == key] for key in keys]
        found: list[dict] = []
        for start in starts:
            stop = start + len(own)
            if not all(_between(places, start - SLACK, stop + SLACK) for places in held):
                continue
            there = sum(self.weights[word] for place, word in enumerate(own)
                        if _between(at.get(word, ()), start + place - SLACK, start + place + SLACK + 1))
            score = there / sum(self.weights[word] for word in own)
            if score < SIMILARITY:
                continue
            place = {"label": label, "exact": False, "start": max(start, 0), "stop": min(stop, len(words)), "score": score}
            if found and start < found[-1]["stop"]:
                if score > found[-1]["score"]:
                    found[-1] = place
            else:
                found.append(place)
        return found


def _between(places: list[int], low: int, high: int) -> bool:
    """Whether one of the sorted places is at least ``low`` and below ``high``."""
    i = bisect_left(places, low)
    return i < len(places) and places[i] < high


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``places``, an
    array of (``label``, ``exact``, ``start``, ``stop``, ``score``) in words,
    ends exclusive.  ``exact`` marks phrases that stand there as they are.  Null
    and empty texts have no words and no places.  Other columns are ignored, and
    rows may repeat.
    """
    texts = texts_of(docs, id_column, text_column)
    index = Index(notices, word_weights(texts, notices))
    place = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [(len(words), index.places(words)) for words in words_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([places for _, places in found], pa.list_(place))], ["doc_id", "n_words", "places"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {kind}, n_words long, places array<struct<label:string,exact:boolean,start:long,stop:long,score:double>>")
