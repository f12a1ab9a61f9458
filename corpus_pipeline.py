"""Turn raw documents into token ids of a clean corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  The folder holds the
tables that stages need besides the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tonnage.llm.decontaminate import contaminated
from tonnage.llm.linededup import delete_repeated_lines
from tonnage.llm.neardup import near_duplicates
from tonnage.llm.pieces import encode_pieces
from tonnage.llm.queries import TOXIC, table
from tonnage.llm.toxicity import fit_examples, score_toxicity
from tonnage.sinks.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    scores = score_toxicity(docs, fit_examples(docs, table(spark, folder, "labels")))
    return docs.join(scores.filter(F.col("score") >= TOXIC).select("doc_id"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that repeat earlier ones; every document stays, with its new length."""
    left = delete_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    classes = near_duplicates(docs)
    return docs.join(classes.filter("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items or edited copies of them."""
    leaks = contaminated(docs, table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left: ``doc_id``, packed ``ids`` and ``n_tokens``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
