"""Publishing decoded wire records: the per-record verdicts, a quarantine of failed records with
their error, clean typed records per entity, and bad-record counts per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.functions.wire import DOCUMENT_COLUMNS, ENTITY_FIELDS, decode_wire_records, first_deliveries, parsed_records, typed_documents


def publish_wire_records(wire: DataFrame, out_root: str) -> DataFrame:
    """Decode ``wire_records`` and write four tables under ``out_root``:

    * ``decoded``     one verdict row per record
    * ``quarantine``  the records that failed, with payload and error
    * ``clean``       records that passed, partitioned by entity, with their typed fields
    * ``bad_counts``  failed records per entity

    Returns the decoded verdicts, read back from what was written.
    """
    spark = wire.sparkSession
    root = out_root.rstrip("/")
    records = parsed_records(wire)
    decoded = decode_wire_records(records)
    decoded.write.mode("overwrite").parquet(f"{root}/decoded")
    verdicts = spark.read.parquet(f"{root}/decoded")
    joined = wire.select("seq", "subject", "payload", "published_at").join(verdicts, "seq", "inner")
    joined.where(~F.col("ok")).select("seq", "entity", "subject", "payload", "published_at", "error") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    joined.where(F.col("ok")).select(
        "seq", "entity", "subject", "record_type", "amount", "block_height", "redelivered", "payload", "published_at"
    ).write.mode("overwrite").partitionBy("entity").parquet(f"{root}/clean")
    verdicts.groupBy("entity").agg(
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).cast("bigint").alias("bad"),
        F.count(F.lit(1)).alias("records"),
    ).write.mode("overwrite").parquet(f"{root}/bad_counts")
    return verdicts


def load_wire_entities(wire: DataFrame, out_root: str) -> DataFrame:
    """Decode whole documents, each distinct payload once, and write under ``out_root``:

    * ``documents``             every parsed document with all typed columns and its ``faults``
    * ``{entity}``              one typed table per entity, of the documents without faults
    * ``quarantine``            documents with faults, and payloads that are no JSON object

    Returns the typed documents, read back from what was written.
    """
    spark, root = wire.sparkSession, out_root.rstrip("/")
    records = parsed_records(first_deliveries(wire))
    typed_documents(records).write.mode("overwrite").parquet(f"{root}/documents")
    documents = spark.read.parquet(f"{root}/documents")
    sound = F.size("faults") == 0
    for entity, fields in ENTITY_FIELDS.items():
        documents.where(sound & (F.col("entity") == entity)).select("seq", *fields).write.mode("overwrite").parquet(f"{root}/{entity}")
    rejected = ["seq", "subject", "entity", "payload", "published_at"]
    unparsed = records.where(F.col("doc").isNull()).select(*rejected, F.array().cast("array<string>").alias("faults"))
    known = F.col("entity").isin(list(ENTITY_FIELDS))
    documents.where(~sound | ~known).select(*rejected, "faults").union(unparsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    return documents.select("seq", "entity", *DOCUMENT_COLUMNS, "faults")
