"""Loading the whole relational model from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.operators.relational import RELATIONAL_TABLES
from utxolake.operators.utxo import utxo_state
from utxolake.sources.feed import Feed, materialize
from utxolake.sources.staging import stage

# Unique key of each relational table.
TABLE_KEYS = {
    "blocks": ["block_height"],
    "transactions": ["tx_id"],
    "transaction_witnesses": ["tx_id", "position"],
    "transaction_storage_slots": ["tx_id", "position"],
    "transaction_proof_set": ["tx_id", "position"],
    "transaction_policies": ["tx_id"],
    "transaction_input_asset_ids": ["tx_id", "position"],
    "transaction_input_contracts": ["tx_id", "contract_id"],
    "transaction_input_contract": ["tx_id"],
    "transaction_output_contract": ["tx_id"],
    "inputs": ["tx_id", "input_index"],
    "outputs": ["tx_id", "output_index"],
    "receipts": ["tx_id", "receipt_index"],
    "utxos": ["utxo_id"],
    "predicates": ["predicate_address"],
    "predicate_transactions": ["tx_id", "input_index"],
    "messages": ["block_height", "message_index"],
}


def model_tables(feed: Feed) -> dict[str, DataFrame]:
    """The seventeen relational tables as DataFrames."""
    tables = {name: build(feed) for name, build in RELATIONAL_TABLES.items()}
    tables["utxos"] = utxo_state(feed)
    return {name: tables[name] for name in TABLE_KEYS}


def unique_on_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key. Keys that repeat only when the feed repeats an id (a transaction id
    seen at two positions) keep the lowest-positioned row, so the table's key holds."""
    order_cols = [c for c in ("block_height", "tx_index", "position", "input_index", "output_index", "receipt_index")
                  if c in df.columns and c not in key]
    if not order_cols:
        return df.dropDuplicates(key)
    others = [c for c in df.columns if c not in key]
    kept = df.groupBy(*key).agg(F.min_by(F.struct(*others), F.struct(*order_cols)).alias("_row"))
    return kept.select(*key, "_row.*").select(*df.columns)


def repeated_heights(feed: Feed) -> DataFrame:
    """Heights of the transactions whose id stands at more than one position of the feed."""
    ids = feed.paired([]).select("tx_id", "block_height")
    again = ids.groupBy("tx_id").count().where("count > 1").select(F.col("tx_id").alias("_id"))
    return ids.join(again, F.col("tx_id").eqNullSafe(F.col("_id")), "left_semi").select("block_height").distinct()


def with_unique_key(df: DataFrame, key: list[str], heights: DataFrame | None) -> DataFrame:
    """The rows of a model table, one per key.

    Tables by height, UTXO or predicate are grouped by their key when they are built. Those by transaction
    repeat a key only where an id repeats, so only rows at such ``heights`` are shuffled (None: there are none).
    """
    if "tx_id" not in key or heights is None:
        return df
    once, again = (df.join(heights, "block_height", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return once.union(unique_on_key(again, key))


def build_relational_model(feed: Feed, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Write every relational table under ``out_root/{table}`` and return row counts.

    The feed is deduplicated once and persisted for all seventeen tables. Each table is written
    with its unique key enforced; counts are read back from the written tables.
    """
    spark = feed.spark
    f = materialize(feed, ("feed_blocks", "feed_transactions", "feed_statuses", "feed_receipts", "feed_events"))
    try:
        heights = stage(repeated_heights(f), "repeated_heights")
        heights = None if heights.isEmpty() else heights
        for name, df in model_tables(f).items():
            with_unique_key(df, TABLE_KEYS[name], heights).write.format(fmt).mode("overwrite").save(f"{out_root.rstrip('/')}/{name}")
    finally:
        f.release()
    counts = [
        (name, spark.read.format(fmt).load(f"{out_root.rstrip('/')}/{name}").count()) for name in TABLE_KEYS
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
