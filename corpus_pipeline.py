"""Turns raw documents into packed training sequences.

Each stage works on all documents that the one before it kept, written to Parquet and read again. The last
stage returns where each document's tokens go; the others return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm import jobs, mixing, ngram_join, packing, substring_dedup, toxicity
from utxolake.sources.staging import stage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, as a model fitted on the corpus labels tells them."""
    scored = toxicity.score(docs, jobs.severity_model(spark, sf_dir), reject=2)
    return scored.where(~F.col("toxic")).drop("severity", "toxic")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group linked by four fifths of their runs of five words: the one with the lowest ``doc_id``.

    Rows are told apart by a hash of ``doc_id`` and text, so those that share a ``doc_id`` or have none are grouped like
    all others, and texts need not be written again to keep their numbers.
    """
    rows = docs.withColumn("_row", F.xxhash64(F.isnull("doc_id"), "doc_id", "text"))
    links = ngram_join.link_documents(rows.select(F.col("_row").alias("doc_id"), "text"), 5, 80)
    groups = links.select(F.col("id").alias("_row"), "component").distinct()
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component").agg(F.min(place).alias("first")).select("first._row")
    others = stage(groups.join(first, "_row", "left_anti").select("_row"), "near_copies")
    return rows.join(others, "_row", "left_anti").dropDuplicates(["doc_id", "text"]).drop("_row")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more out of the texts where they also stand earlier; the first copy stays."""
    cut = substring_dedup.remove_repeated_words(docs, 35, keep_first=True)
    return cut.where("n_removed < n_words or n_words = 0").drop("n_words", "n_removed").withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins documents until small sources have their larger share, and shuffles them."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).drop("copy")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages, in order, to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
