"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on all documents
that the stage before it kept.  All but the last return the columns of
``documents``.  ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from caregrid.llm import near_duplicates, packing, personal_data, quality_classifier, source_mixing
from caregrid.llm.frames import stored, with_ids
from caregrid.llm.jobs import table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality_classifier.train(docs, table(spark, data_dir, "labels"))
    return quality_classifier.score_documents(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id.

    Of rows that repeat a doc_id and its text one stays.  A document without an id goes by a hash of its text, and
    different texts that share a doc_id go by a hash of both.  Rows with neither id nor text stay as they are.
    """
    empty = F.col("doc_id").isNull() & F.col("text").isNull()
    text_hash = F.xxhash64("text")
    shared = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text_hash).alias("low"), F.max(text_hash).alias("high"))
                    .where("low <> high").select(F.col("doc_id").alias("own_id"), F.lit(True).alias("shared")), "shared-ids")
    named = docs.where(~empty).withColumnRenamed("doc_id", "own_id").join(shared, "own_id", "left").withColumn(
        "doc_id", F.when(F.col("shared"), F.xxhash64("own_id", "text")).otherwise(F.coalesce("own_id", text_hash))).drop("shared")
    kept = stored(near_duplicates.near_duplicates(named).where("kept").groupBy("doc_id").count(), "kept")
    once = with_ids(named, stored(kept.where("count = 1").select("doc_id"), "kept-once"))
    repeated = with_ids(named, stored(kept.where("count > 1").select("doc_id"), "kept-repeated")).dropDuplicates(["doc_id"])
    distinct = once.unionByName(repeated).drop("doc_id").withColumnRenamed("own_id", "doc_id").select(*docs.columns)
    return distinct.union(docs.where(empty))


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with personal data in their texts masked."""
    return personal_data.redact(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that each source comes near its share of the words."""
    mixed = source_mixing.mix(docs)
    return mixed.withColumn("time", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result is the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
