"""Who holds what: account statements of addresses, and addresses that act as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.functions.exprs import hex_text
from utxolake.operators.graph import components
from utxolake.operators.running import WIDTH, with_running_total
from utxolake.operators.utxo import utxo_event_rows
from utxolake.sources.feed import Feed
from utxolake.sources.staging import stage

_SUM = "decimal(38,0)"


def address_asset_ledger(feed: Feed, width: int = WIDTH) -> DataFrame:
    """Coins that each address received and spent per asset and transaction, with its running balance.

    Coins created before the data are known only from their spending, so a balance may be negative.
    """
    coins = utxo_event_rows(feed).where("type <> 'input_contract' and to_address is not null and asset_id is not null")
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast(_SUM)
    total = lambda status: F.sum(F.when(F.col("status") == status, amount).otherwise(0)).cast(_SUM)
    moved = coins.groupBy(F.col("to_address").alias("address"), "asset_id", "block_height", "tx_index", "tx_id").agg(
        total("unspent").alias("received"), total("spent").alias("spent"))
    moved = moved.withColumn("gain", (F.col("received") - F.col("spent")).cast(_SUM))
    ledger = with_running_total(moved, ["address", "asset_id"], "block_height", "gain", "balance", then=("tx_index",), width=width)
    return ledger.select(hex_text("address").alias("address"), hex_text("asset_id").alias("asset_id"), "block_height", "tx_index",
                         hex_text("tx_id").alias("tx_id"), "received", "spent", F.col("balance").cast(_SUM).alias("balance"))


def cluster_addresses_by_cospending(feed: Feed) -> DataFrame:
    """Addresses that sign coins of one transaction together, directly or through others, as one holder.

    The signers of a transaction are linked to the smallest of them, not to each other. Predicate coins and
    messages need no common signer and link nothing.
    """
    signed = F.filter("inputs", lambda x: (x["kind"] == "CoinSigned") & x["owner"].isNotNull())
    signers = feed.paired(["inputs"]).select(F.array_distinct(F.transform(signed, lambda x: x["owner"])).alias("owners")).where(F.size("owners") > 0)
    links = stage(signers.select(F.explode("owners").alias("high"), F.array_min("owners").alias("low")).distinct(), "signers")
    clusters = links.select(F.col("high").alias("address")).distinct().join(components(links).withColumnRenamed("node", "address"), "address", "left")
    clusters = clusters.select("address", F.coalesce("component", "address").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster").select(hex_text("address").alias("address"), hex_text("cluster").alias("cluster_id"), "cluster_size")
