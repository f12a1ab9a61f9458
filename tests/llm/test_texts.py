"""Operators that work text by text; texts, labels, secrets and personal data are made up for the tests."""

import os
import random
import re
import struct

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tonnage.llm import warc
from tonnage.llm.pieces import encode_pieces
from tonnage.llm.pseudonyms import check_digit, permute, pseudonym, pseudonymise
from tonnage.llm.quality import fit_quality, score_quality
from tonnage.llm.secretscan import RULES, find_secrets, trigram_query
from tonnage.llm.toxicity import fit_examples, score_toxicity
from tonnage.llm.words import word_hashes, word_runs

WORDS = [a + b for a in ("lo", "ver", "min", "tas", "qui", "é") for b in ("ra", "den", "sol", "ti", "mok")]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_word_hashes_agree_exactly_when_words_do():
    texts = ["One two, ONE\ntwo_3", None, "", "two", "x" * 3000 + " é-é"]
    hashes, first = word_hashes(pa.array(texts))
    words = [re.findall(r"[^\W]+", (t or "").lower()) for t in texts]
    flat = [w for ws in words for w in ws]
    assert first.tolist() == [0, 4, 4, 4, 5, 8]
    assert [[a == b for b in hashes] for a in hashes] == [[a == b for b in flat] for a in flat]
    runs, runs_first = word_runs(hashes, first, 2)
    assert runs_first.tolist() == [0, 3, 3, 3, 4, 6]


def test_pieces_equal_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = [None, "", " ", "  two  spaces ", "▁marked▁ ", "line\nbreak\ttab", "日本語 😀 é", "<s> </s>", "x" * 5000]
    texts += ["".join(rng.choices("ab é▁\n.<0x>😀", k=rng.randint(1, 40))) for _ in range(300)]
    for row in encode_pieces(frame(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert list(struct.unpack(f"<{row.n_tokens}I", row.ids)) == ids
        assert row.decoded == library.decode(ids)


def test_secrets_are_where_plain_search_finds_them(spark):
    texts = [None, "", "Password = 'abc123XYZ' token:ab secret=token:abcdef", "é😀 AKIA" + "A1" * 8 + " AKIASHORT", "0f" * 12 + "g" + "ab" * 11,
             "api_key=abcdef\n" * 50, "token = \"" + "0a" * 20 + "\""]
    rules = {"assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    for row in find_secrets(frame(spark, texts), RULES).collect():
        want = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(rules.items())
                for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[group]) >= least]
        assert [(s.start, s.kind, s.end) for s in row.spans] == [(a, kind, b) for a, _, kind, b in sorted(want)]


def test_secrets_of_known_formats_are_found_whatever_the_id(spark):
    # All secrets are made up for the test.
    secrets = {"private_key": "-----BEGIN RSA PRIVATE KEY-----\n" + "Ab1+" * 20 + "\n-----END", "web_token": "eyJ" + "aB0" * 9 + ".eyJ" + "c1_" * 9 + "." + "x-9" * 9,
               "code_host": "ghp_" + "Zy9" * 12, "chat": "xoxb-" + "12ab-" * 6, "payment": "sk_live_" + "q7" * 12, "maps": "AIza" + "Qw3_-" * 7}
    docs = spark.createDataFrame([(None, f"é {secret} .") for secret in secrets.values()] + [(None, "ghp_short sk_live_ eyJ.eyJ.x"), (None, None)], "doc_id long, text string")
    found = sorted((s.kind, s.start, s.end) for r in find_secrets(docs).collect() for s in r.spans)
    assert found == sorted((kind, 2, 2 + len(secret)) for kind, secret in secrets.items())


def test_trigram_queries_hold_what_every_match_needs():
    assert trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("ab(c|[0-9])de") == []
    assert trigram_query("api_?key=") == [["_ke", "api", "ey=", "i_k", "key", "pi_"], ["api", "ey=", "ike", "key", "pik"]]
    assert len(trigram_query(RULES[0].pattern)) == 6


def test_quality_is_learned_from_held_in_labels(spark):
    good, bad = [prose(i) for i in range(80)], [" ".join(w + "!!" for w in prose(i).upper().split()) if i % 2 else f"{WORDS[i % 9]} " * 60 for i in range(80)]
    docs = frame(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as quality").union(spark.createDataFrame([(0, None)], "doc_id long, quality int"))
    weights = fit_quality(docs, labels.filter("doc_id < 160"), learn=F.col("doc_id") < 100)
    scores = {r.doc_id: r.score for r in score_quality(docs, weights).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(100, 160))
    assert len(scores) == 162 and 0 <= scores[160] == scores[161] <= 1


def test_toxicity_follows_the_nearest_examples(spark):
    rude = ["grobian", "flegel", "narrkopf"]
    texts = [prose(i) + (f" {rude[i % 3]} {rude[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(300)] + [None, ""]
    docs = frame(spark, texts)
    labels = docs.filter("doc_id < 300").selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    index = fit_examples(docs, labels, learn=F.col("doc_id") < 200)
    rows = {r.doc_id: r for r in score_toxicity(docs, index).collect()}
    assert all((rows[i].score >= 0.5) == (i % 4 == 0) for i in range(200, 300))
    assert set(rows[200].neighbours) <= set(range(0, 200, 4)) and rows[300].neighbours == []
    # Skipping blocks changes nothing: the neighbours are the nearest of all examples.
    vector = index.weights[:, 5]
    places, near = index.nearest(vector)
    assert near.tolist() == pytest.approx(sorted(vector @ index.weights, reverse=True)[:len(near)])


def test_pages_survive_archives(spark, scratch):
    body = "é<p>" * 400
    pages = [(5, "http://a/1", body), (3, None, body), (9, "http://a /2", body), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"),
             (7, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: fake\r\n\r\n" * 9), (4, "u", "short")]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    warc.write_archives(df, f"{scratch}/warc", segment_bytes=500)
    got = {int(r.page): r for r in warc.stored_pages(spark, f"{scratch}/warc").collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 9] and all(r.complete for r in got.values())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: "3", 9: "3"}
    assert all(got[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)
    stored = {int(r.page): bytes(r.payload).decode() for r in warc.read_pages(spark, f"{scratch}/warc").filter("type = 'response'").collect()}
    assert stored == {i: html or "" for i, _, html in pages if i not in (5, 9)}


def test_broken_framing_has_no_payload():
    assert warc.dechunk(warc.chunk(b"abc" * 9999, 100)) == b"abc" * 9999
    assert warc.dechunk(b"5\r\nab") is None and warc.dechunk(b"zz\r\n") is None and warc.dechunk(b"") is None


@pytest.mark.parametrize("size", [1, 2, 10, 257])
def test_permutation_reaches_every_value_once_and_can_be_undone(size):
    new = [permute(i, size, b"key", "test") for i in range(size)]
    assert sorted(new) == list(range(size))
    assert [permute(i, size, b"key", "test", undo=True) for i in new] == list(range(size))


def test_pseudonyms_keep_formats_and_links(spark):
    card = "411111111111111" + check_digit("411111111111111")
    values = ["ann.lee7@example.org", card, "+1 (212) 555-0147", "10.20.30.40", "1999-12-31"]
    texts = [f"x {' y '.join(values)} z", f"again {card}.", "1234567890123456 v 300.1.1.1 v 1999-13-41", None]
    rows = {r.doc_id: r for r in pseudonymise(frame(spark, texts), b"secret").collect()}
    new = re.fullmatch("x (.*) y (.*) y (.*) y (.*) y (.*) z", rows[0].text).groups()
    assert not set(new) & set(values) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[2])
    assert new[1][-1] == check_digit(new[1][:-1]) and rows[1].text == f"again {new[1]}."
    assert rows[2].text == texts[2] and rows[3].text == ""
    assert [pseudonym(kind, v, b"secret", undo=True)[1] for kind, v in zip(("email", "number", "number", "ip", "date"), new)] == values


@pytest.mark.parametrize("value, kind", [
    ("0171 2345678", "phone"), ("5551234567", "phone"), ("01712345678", "phone"), ("555 1234567", "phone"), ("00491712345678", "phone"),
    ("030/1234567", "phone"), ("06 12 34 56 78", "phone"), ("212-555-0147", "phone"),
    ("1984-05-06", "date")])
def test_short_forms_of_personal_data_are_replaced(spark, value, kind):
    # All numbers and dates are made up for the test.
    after = "T10:00" if kind == "date" else ""
    hidden = pseudonymise(frame(spark, [f"x {value}{after} y"]), b"secret")
    row = hidden.first()
    assert value not in row.text and row.text.endswith(f"{after} y") and row.replaced == {kind: 1}
    assert pseudonymise(hidden, b"secret", undo=True).first().text == f"x {value}{after} y"


def test_other_numbers_stay(spark):
    texts = ["pi is 3.141592653, not 0.123456789", "at 1700000000 s", "1984-05-06x", "no 123456789",
             "sales in 2019 2020 2021", "100 000 000 people", "1.250.000.000 cells", "odds 1234/567890", *(f"at {1700000000000 + i} ms" for i in range(40))]
    assert [r.text for r in pseudonymise(frame(spark, texts), b"secret").orderBy("doc_id").collect()] == texts
