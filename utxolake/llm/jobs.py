"""Runnable jobs over a corpus folder: each takes a Spark session and the folder with the tables.

They apply the operators of this package, with their standard parameters, to whole tables: ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.llm import embedding_dedup, fingerprints, mixing, ngram_join, packing, secret_scan, substring_dedup, suffix_array_dedup, toxicity, url_filter
from utxolake.sources.staging import stage

#: Sites whose pages may be used, and parts of them that may not.
SITE_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The site rule that holds for each page, and its verdict."""
    return url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def severity_model(spark: SparkSession, folder: str) -> toxicity.Severity:
    """Fitted on the labels, in three grades: 0 good text, 1 poor text, 2 toxic text.

    The labels are drawn first, so that only the texts that the model is fitted on leave their place.
    """
    grade = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    labels = _table(spark, folder, "labels").where("toxic is not null and quality is not null").select("doc_id", grade.alias("grade"))
    chosen = stage(toxicity.chosen_labels(labels, 3), "chosen_labels")
    texts = _table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.fit(stage(texts, "labelled_texts"), 3)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of each document, and whether it is toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(documents, severity_model(spark, folder), reject=2).drop("text")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, shuffled."""
    documents = _table(spark, folder, "documents")
    return mixing.mix(documents, mixing.tempered_weights(documents))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer)


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand in two places."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.kept_digest(substring_dedup.remove_repeated_words(documents, 35))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return ngram_join.with_components(documents, 3, 90).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how much they change when half of a text does."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that stand in two places."""
    return suffix_array_dedup.remove_repeated_bytes(_table(spark, folder, "documents"), 200).drop("kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one of each group that is kept."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"), 0.9)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known format, where they are, and how many bits the hardest value to guess has."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.common_words(documents)).drop("text")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex", "guess")), F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"), F.array_max(F.transform("secrets", lambda s: s["bits"])).alias("most_bits"))
