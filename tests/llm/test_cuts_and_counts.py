"""Licence search, source comparison and infilling against plain versions; texts and notices are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tonnage.llm import divergence, queries
from tonnage.llm.infill import fill_in_middle, restored
from tonnage.llm.licenses import NOTICES, PHRASES, find_licenses

ODD = [None, "", " ", "\n\t ", "é", "x" * 70_000, "日本 語 😀 é b ", "a <M> b c d", "<P", " a  b\n"]


@pytest.fixture
def write(spark, scratch):
    """Write documents as the table that the queries read; returns its folder."""
    def writer(rows, schema="doc_id long, text string, lang string, source string, rank int, value string"):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
        return scratch
    return writer


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilled_texts_equal_a_plain_version(spark, write):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("ab é\n😀日 .", k=rng.randint(1, 60))) for _ in range(400)]
    folder = write([(i, t, None, None, 1, "x") for i, t in enumerate(texts)])
    forms = set()
    for row in queries.infilled_texts(spark, folder).collect():
        text = texts[row.doc_id] or ""
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = sha(f"42:{row.doc_id}")
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        form = "spm" if h[3] % 100 < 80 else "psm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        sizes = (len(prefix), len(middle))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            form, output, sizes = "plain", text, (None, None)
        forms.add(form)
        assert tuple(row) == (row.doc_id, len(tokens), form, *sizes, sha(output), sha(text))
    assert forms == {"plain", "psm", "spm"}


def test_infill_cuts_between_characters(spark):
    texts = ["日本語 😀é ab" * n for n in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    cut = fill_in_middle(docs, percent=100, suffix_first=50, by_word=False, markers=("[P]", "[S]", "[M]"), id_column="id", text_column="body")
    back = cut.withColumn("back", restored(F.col("output"), F.col("form"), ("[P]", "[S]", "[M]"))).collect()
    assert [(r.doc_id, r.n, r.back) for r in sorted(back)] == [(i, len(t), t) for i, t in enumerate(texts)]
    for row in back[1:]:
        parts = dict(zip(re.findall(r"\[(.)\]", row.output), re.split(r"\[.\]", row.output)[1:]))
        assert (len(parts["P"]), len(parts["M"])) == (row.prefix_chars, row.middle_chars)


def test_license_phrases_are_where_plain_search_finds_them(spark, write):
    rng = random.Random(8)
    words = ["under", "the", "MIT", "license", "Apache", "version", "2", "CC", "by", "nc", "é", "License"]
    texts = ODD + ["Released under the MIT License. CC BY-NC 4.0", "Apache License,\nVersion 2.0", "under the mit license", "mit licence"]
    texts += [rng.choice((" ", "-", ", ")).join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(200)]
    folder = write([(i, t, None, None, 1, "x") for i, t in enumerate(texts)])
    for row in queries.license_labels(spark, folder).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id]))
        places = [(i, p.label) for p in PHRASES for i in range(len(found)) if found[i:i + len(p.words.split())] == p.words.split()]
        starts = [i for i, _ in places]
        assert tuple(row)[:6] == (row.doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None),
                                  ",".join(sorted({label for _, label in places})))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",") + [""])
        assert row.score == 1 if places else 0 <= row.score <= 1


def test_edited_license_notices_are_found_with_their_key_phrases(spark):
    other = "some words that stand in front of it "
    edited = [other + n.words.replace(" of ", " of all ", 1).upper() + " " + other for n in NOTICES]
    without_keys = [other + re.sub(n.keys[0], "", n.words) for n in NOTICES]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(edited + without_keys)], "doc_id string, text string")
    found = {int(r.doc_id): [p.label for p in r.places] for r in find_licenses(docs).collect()}
    assert all(n.label in found[i] for i, n in enumerate(NOTICES))
    assert not any(found[len(NOTICES) + i] for i in range(len(NOTICES)))


def plain_divergence(rows, least, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {lang: sorted(t for t, n in terms.items() if n >= least) for lang, terms in docs.items()}

    def share(lang, counts):
        n = sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // n for t in kept[lang]}

    out = []
    for (lang, source), counts in groups.items():
        own, whole = share(lang, counts), share(lang, sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        pairs = [(-sum(abs(p - q) for p, q in zip(own.values(), share(lang, c).values())), other.encode()) for (l, other), c in groups.items() if l == lang and other != source]
        terms = [(whole[t] - own[t], t.encode()) for t in kept[lang] if counts[t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1 << 21, 70])
def test_source_divergence_equals_a_plain_version(spark, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 16)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(divergence, "SOURCES_AT_ONCE", 3)
    rng = random.Random(2)
    words = ["".join(p) for p in product("aéB", "cd", "xyZ日", "op", "qr")]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60), weights=range(1, len(words) + 1))), rng.choice(["en", "de", None]),
             rng.choice(["a", "é", "b", None, "s1", "s2", "s3"]), 7, "x") for i in range(300)]
    rows += [(None, None, "fr", "a", None, None), (1, "only text", "fr", "b", 1, "y"), (1, "only text", "fr", "b", 1, "y"), (2, "", "it", None, 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rank int, value string")
    found = divergence.source_divergence(docs, least_documents=10, top=8)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 10, 8)


def test_perfect_hash_fills_every_slot():
    for size in (1, 2, 5, 1300):
        hashes = np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64)
        moves, slots = divergence.perfect_hash(hashes)
        assert sorted(slots) == list(range(size))
    with pytest.raises(ValueError, match="same 64-bit hash"):
        divergence.perfect_hash(np.array([3, 3], np.uint64))


def test_shares_are_exact():
    counts = np.array([0, 7, 10**12, 8 * 10**15])
    whole = counts.sum() + 5 * len(counts)
    assert divergence.shares(counts, whole).tolist() == [1 + 10**9 * (int(c) + 5) // int(whole) for c in counts]


def test_empty_tables_give_empty_results(spark, write):
    folder = write([])
    for query in (queries.infilled_texts, queries.license_labels, queries.source_term_shares):
        assert query(spark, folder).count() == 0
