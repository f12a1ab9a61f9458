"""The text operators applied to a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tonnage.llm import warc
from tonnage.llm.decontaminate import contaminated
from tonnage.llm.divergence import source_divergence
from tonnage.llm.exactdup import exact_duplicates
from tonnage.llm.infill import fill_in_middle, restored
from tonnage.llm.licenses import find_licenses
from tonnage.llm.linededup import delete_repeated_lines
from tonnage.llm.neardup import near_duplicates
from tonnage.llm.pieces import encode_pieces
from tonnage.llm.pseudonyms import pseudonymise
from tonnage.llm.quality import fit_quality, score_quality
from tonnage.llm.secretscan import RULES, find_secrets
from tonnage.llm.toxicity import fit_examples, score_toxicity
from tonnage.sinks.storage import scratch_folder

#: Scores from which a text counts as good, or as toxic.
GOOD, TOXIC = 0.7, 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of the documents that an id belongs to, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and say how each is stored."""
    pages = table(spark, folder, "pages")
    path = scratch_folder(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.stored_pages(spark, path).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "complete")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a quality classifier that a quarter of the ids was held out of."""
    docs, held_out = table(spark, folder, "documents"), fold(4) == 2
    weights = fit_quality(docs, table(spark, folder, "labels"), learn=~held_out)
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of every document and list where they are."""
    found = find_secrets(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    basic = F.filter("spans", lambda s: s["kind"].isin(*[rule.kind for rule in RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(rule.kind) for rule in RULES), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its nearest labelled examples; a fifth of the ids is held out of them."""
    docs, held_out = table(spark, folder, "documents"), fold(5) == 0
    index = fit_examples(docs, table(spark, folder, "labels"), learn=~held_out)
    return score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "neighbours", "similarities")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies among all documents."""
    return near_duplicates(table(spark, folder, "documents"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delete runs of lines that repeat earlier ones from all documents."""
    return delete_repeated_lines(table(spark, folder, "documents"))


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in all documents; the key comes from PSEUDONYM_KEY, or is a public one for trials."""
    key = os.environ.get("PSEUDONYM_KEY", "public trial key").encode()
    return pseudonymise(table(spark, folder, "documents"), key)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts, white space aside."""
    return exact_duplicates(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the SentencePiece model in TOKENIZER_DIR, and decode them again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(table(spark, folder, "documents"), model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold benchmark items or edited copies of them."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count the phrases that name a licence in every document, and label it by them and by whole notices."""
    exact = F.filter("places", lambda place: place["exact"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    starts = F.transform(exact, lambda place: place["start"])
    return find_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["score"])), F.lit(0.0)).alias("score"))


def source_term_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of each language by the terms of their documents."""
    return source_divergence(table(spark, folder, "documents"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, and restore them."""
    cut = fill_in_middle(table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
