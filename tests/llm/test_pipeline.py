"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

import random

import corpus_pipeline


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], "doc_id long, text string, source string, n_chars int")


def test_repeated_lines_go_but_their_documents_stay(spark):
    passage = words(1, 40) + "."
    docs = frame(spark, [(1, f"{passage}\n{words(2, 30)}."), (2, f"{words(3, 30)}.\n{passage}"), (3, None)])
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert left.schema.simpleString() == docs.schema.simpleString()
    got = {r.doc_id: (r.text, r.n_chars) for r in left.collect()}
    assert got == {1: (docs.first().text, docs.first().n_chars), 2: (f"{words(3, 30)}.\n", len(words(3, 30)) + 2), 3: ("", 0)}


def test_documents_with_benchmark_items_go(spark, scratch):
    item = words(4, 40)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = frame(spark, [(1, f"{words(5, 50)} {item} {words(6, 50)}"), (2, words(8, 80)), (3, None)])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(left.columns) == sorted(docs.columns)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]
