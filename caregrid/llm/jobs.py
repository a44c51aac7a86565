"""Jobs of (spark, data_dir) that apply the operators of this subpackage to whole tables.

Each returns one row per document, vector or piece, with digests where the real
output is text.  Models learn only from documents outside ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import (chat_format, decontamination, fill_in_middle, language_mixture, near_duplicates, nearest_vectors,
               packing, personal_data, quality_classifier, quality_rules, source_mixing)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all ids, kept for measuring accuracy; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the clear finds, and all spans."""
    found = personal_data.detect(table(spark, data_dir, "documents").select("doc_id", "text"))
    clear = F.filter("pii_spans", lambda s: s.clear)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(clear, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(clear), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest the recovered turns and the text that is trained on."""
    read = chat_format.parse_conversations(chat_format.format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return source_mixing.mix(table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a classifier trained on the labels."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(documents, table(spark, data_dir, "labels").where(~held_out()))
    return quality_classifier.score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document and its share, by a model trained on the documents' lang column."""
    documents = table(spark, data_dir, "documents")
    model = language_mixture.train(documents.where(~held_out()))
    return language_mixture.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with digests of the example and of the text read back."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))
