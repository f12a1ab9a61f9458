"""Operators that look for copies, repeated lines and benchmark items; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tonnage.llm import neardup
from tonnage.llm.components import components
from tonnage.llm.decontaminate import contaminated
from tonnage.llm.exactdup import directory, exact_duplicates
from tonnage.llm.linededup import delete_repeated_lines, repeated_runs
from tonnage.llm.neardup import near_duplicates

SCHEMA = "doc_id long, text string, hash string, bands int"  # two columns with names that operators use themselves


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)).capitalize() + "."


def text(seed, sentences=12):
    rng = random.Random(seed)
    return " ".join(sentence(rng, rng.randint(6, 12)) for _ in range(sentences))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


def edited(whole, seed, share):
    """The text with a share of its words replaced."""
    words = whole.split(" ")
    for i in random.Random(seed).sample(range(len(words)), round(share * len(words))):
        words[i] = "edited"
    return " ".join(words)


def test_exact_duplicates_match_a_plain_grouping(spark):
    rows = [(3, "a  b"), (1, "a\n\tb"), (2, "a b "), (5, None), (4, ""), (7, text(1) * 50), (6, text(1) * 50), (8, "A b"), (8, "A b"), (None, "lone")]
    got = {(r.doc_id, r.digest): (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(frame(spark, rows), capacity=2).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    want = {(i, hashlib.sha256(t.encode()).hexdigest()): (min(ids, key=lambda x: (x is None, x)), len(ids), i == min(ids, key=lambda x: (x is None, x)))
            for t, ids in groups.items() for i in ids}
    assert got == want
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_directory_splits_until_no_bucket_is_overfull(spark):
    keys = spark.range(1000).selectExpr("xxhash64(id) as key")
    cells, depth = directory(keys, capacity=100)
    assert depth >= 4
    found = keys.selectExpr(f"shiftrightunsigned(key, {64 - depth}) as cell").join(cells, "cell").groupBy("bucket").count()
    assert found.agg({"count": "max"}).first()[0] <= 100 and found.agg({"count": "sum"}).first()[0] == 1000


def test_near_duplicates_group_edited_copies(spark):
    rows = [(i, text(i, 30)) for i in range(40)]
    rows += [(100 + i, edited(rows[i % 4][1], i, 0.01)) for i in range(60)]
    rows += [(200, rows[9][1].upper()), (300, None), (301, ""), (302, " .. "), (303, "two words"), (304, "Two words!")]
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == i for i in range(40))
    assert all(got[100 + i] == i % 4 for i in range(60))
    assert (got[200], got[301], got[302], got[304]) == (9, 300, 300, 303)
    assert near_duplicates(frame(spark, [])).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (52, 51)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(31)}, 50: 50, 51: 50, 52: 50}


def test_repeated_runs_are_deleted_at_their_later_place(spark):
    passage, short = text(7, 6), "See all offers."
    rows = [(2, f"{text(1)} {passage}\n{short}"), (1, f"{short}\n{passage} {text(2)}"), (3, f"{short}\n{text(3)}\n{short}"),
            (4, passage), (5, None), (6, f"{text(4)}\n{text(5)}\n{text(4)}")]
    result = delete_repeated_lines(frame(spark, rows))
    got = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == ["doc_id", "text", "hash", "bands"]
    assert got[1] == rows[1][1] and got[3] == rows[2][1]
    assert passage not in got[2] and text(1) in got[2]
    assert got[4] == "" and got[5] == ""
    assert got[6].count(text(4)) == 1 and text(5) in got[6]
    assert delete_repeated_lines(frame(spark, [])).count() == 0


def test_repeated_runs_meet_their_own_earlier_copy(spark):
    # Whichever line of a run stands alone, or with a neighbour, in an earlier text, the run is still known.
    for seed in range(4):
        rng = random.Random(seed)
        f, g, h = (sentence(rng, 9)[:50] + "." for _ in range(3))
        rows = [(1, f), (2, f"{g} {text(10)} {h}"), (3, f"{f} {g}"), (4, f"{g} {h}"), (5, f"{text(11)} {f} {g} {h} {text(12)}"), (6, f"{text(13)} {f} {g} {h} {text(14)}")]
        got = {r.doc_id: r.text for r in delete_repeated_lines(frame(spark, rows)).collect()}
        assert all(got[i] == t for i, t in rows[:5])
        assert got[6] == f"{text(13)} {text(14)}"


def test_repeated_runs_equal_those_of_a_plain_search(spark):
    rng = random.Random(5)
    lines = [f"{'abcdefghijkl'[i] * rng.choice([2, 9, 30, 45, 130])}." for i in range(12)]
    texts = [[rng.randrange(12) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    got = {r.doc_id: r.text for r in delete_repeated_lines(frame(spark, [(i, "\n".join(lines[x] for x in t)) for i, t in enumerate(texts)])).collect()}
    seen = set()
    for i, t in enumerate(texts):
        gone = set()
        for start in range(len(t)):
            for stop in range(start + 1, len(t) + 1):
                if sum(len(lines[x]) + 1 for x in t[start:stop]) >= 120:
                    gone |= set(range(start, stop)) if tuple(t[start:stop]) in seen else set()
                    seen.add(tuple(t[start:stop]))
        assert got[i].split() == [lines[x] for n, x in enumerate(t) if n not in gone]


def test_repeated_runs_are_found_with_two_shuffles(spark):
    # One brings equal fingerprints together, the other the runs of a document.
    texts = frame(spark, [(i, text(i % 3)) for i in range(6)]).select(F.struct("doc_id").alias("doc"), "text")
    plan = repeated_runs(texts, 120)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


@pytest.mark.parametrize("share, found", [(0.0, True), (0.1, True), (1.0, False)])
def test_benchmark_items_are_found_though_edited(spark, share, found):
    items = spark.createDataFrame([(i, text(900 + i, 4)) for i in range(5)] + [(8, None), (9, "")], "item_id long, text string")
    rows = [(i, text(i)) for i in range(20)] + [(50, f"{text(60)} {edited(text(902, 4), 1, share)} {text(61)}"), (51, None), (52, "")]
    got = contaminated(frame(spark, rows), items).collect()
    assert [(r.doc_id, r.item_id) for r in got] == ([(50, 2)] if found else [])
    if share == 0:
        words = rows[20][1].split()
        assert got[0].score == 1 and " ".join(words[got[0].first_word:got[0].end_word]) == text(902, 4)


def test_benchmark_items_are_found_with_every_sixth_word_replaced(spark):
    item = text(902, 4)
    words = [w if i % 6 else "edited" for i, w in enumerate(item.split(" "))]
    items = spark.createDataFrame([(2, item)], "item_id long, text string")
    for others in ([], [(1, f"{text(1)} {item}")]):
        got = contaminated(frame(spark, [(50, f"{text(60)} {' '.join(words)} {text(61)}"), *others]), items).collect()
        assert sorted(r.doc_id for r in got) == sorted([50, *(i for i, _ in others)])
        assert all(r.score > 0.7 for r in got)


def replaced(words, rng, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize("original", [-1, 1000])
def test_copies_join_their_original_wherever_it_stands(spark, original):
    rng = random.Random(4)
    words = text(1, 60).split()[:320]
    rows = [(original, " ".join(words))] + [(i, " ".join(replaced(words, rng, 3))) for i in range(400)]
    rows += [(2000 + i, text(100 + i, 30)) for i in range(20)]
    found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert {found[i] for i, _ in rows[:401]} == {min(original, 0)}
    assert all(found[i] == i for i, _ in rows[401:])


@pytest.mark.parametrize("texts_at_once", [7, 1500])
def test_near_duplicate_classes_equal_those_of_all_pairs(spark, monkeypatch, texts_at_once):
    """Chains of edits: neighbours are similar, distant texts are not, and no text is similar to all."""
    monkeypatch.setattr(neardup, "TASK_TEXTS", texts_at_once)
    rng, rows = random.Random(9), []
    for chain in range(4):
        words = text(chain, 40).split()[:220]
        for _ in range(30):
            rows.append((len(rows), " ".join(words)))
            words = replaced(words, rng, 1 + chain)
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.lower().replace(".", "").split() for _, t in rows)]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for k in range(i):
            if len(runs[i] & runs[k]) >= 0.8 * len(runs[i] | runs[k]) and root[i] != root[k]:
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert [found[i] for i in range(len(rows))] == root


def test_similar_texts_left_apart_are_joined_by_few_links(spark):
    words = text(1, 60).split()[:320]
    texts = spark.createDataFrame([(i, " ".join(replaced(words, random.Random(i), 2))) for i in range(40)], "doc_id long, text string")
    members = texts.selectExpr("1L AS bucket", "doc_id", "doc_id AS root", "doc_id > 0 AS rest")
    idf = neardup.weights_of(neardup.document_frequencies(texts))
    links = neardup.links_of_rest(members, texts, idf, 0.8)
    assert links.count() == 39
    assert {r.root for r in components(links).collect()} == {0}
