"""Audit of the feed against the model's keys and references.

Each check is an anti-join or a grouped count over distinct rows; results are unioned into one
violation table. No check collects a group: duplicate keys are found by counting per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.functions import vocab
from utxolake.functions.exprs import hex_text, utxo_struct_key
from utxolake.sources.feed import Feed

COLUMNS = ["check", "block_height", "position", "item"]


def _rows(df: DataFrame, check: str, height: str, position: str, item) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"), F.col(height).cast("bigint").alias("block_height"),
        F.col(position).cast("int").alias("position"),
        (item if item is not None else F.lit(None).cast("string")).alias("item"),
    )


def check_integrity(feed: Feed) -> DataFrame:
    blocks = feed.raw("feed_blocks").select(F.col("height").alias("block_height")).distinct()
    txs = feed.transactions(["block_height", "tx_index"])
    sts = feed.statuses(["tx_id"]).withColumnRenamed("status_index", "tx_index")
    rec_keys = feed.receipts(["tx_id"]).select(
        "block_height", F.col("status_index").alias("tx_index"), "receipt_index", F.col("tx_id").alias("rtx"))

    orphan_tx = _rows(txs.join(blocks, "block_height", "left_anti"), "orphan_transaction",
                      "block_height", "tx_index", None)
    missing = _rows(txs.join(sts, ["block_height", "tx_index"], "left_anti"), "missing_status",
                    "block_height", "tx_index", None)
    orphan_status = _rows(sts.join(txs, ["block_height", "tx_index"], "left_anti"), "orphan_status",
                          "block_height", "tx_index", hex_text("tx_id"))
    orphan_receipt = _rows(rec_keys.join(sts, ["block_height", "tx_index"], "left_anti"), "orphan_receipt",
                           "block_height", "tx_index", hex_text("rtx"))

    dup_ids = sts.groupBy("tx_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("tx_id")
    duplicate = _rows(sts.join(dup_ids, "tx_id", "left_semi"), "duplicate_tx_id",
                      "block_height", "tx_index", hex_text("tx_id"))

    ins = feed.transactions(["inputs"]).select(
        "block_height", "tx_index", F.posexplode("inputs").alias("input_index", "i"))
    spends = ins.where(F.col("i.kind").isin(["Contract", *vocab.COIN_INPUTS])).select(
        "block_height", "tx_index", "input_index", utxo_struct_key("i.utxo_id").alias("utxo_id"))
    twice = spends.groupBy("utxo_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("utxo_id")
    double = _rows(spends.join(twice, "utxo_id", "left_semi"), "double_spend",
                   "block_height", "tx_index", hex_text("utxo_id"))

    out = orphan_tx
    for part in (missing, orphan_status, orphan_receipt, duplicate, double):
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------- reference SQL
CHECK_INTEGRITY_SQL = """
WITH txs AS (SELECT DISTINCT ON (block_height, tx_index) block_height, tx_index, inputs FROM feed_transactions
             ORDER BY block_height, tx_index, received_at),
sts AS (SELECT DISTINCT ON (block_height, status_index) block_height, status_index, tx_id FROM feed_statuses
        ORDER BY block_height, status_index, received_at),
recs AS (SELECT DISTINCT ON (block_height, status_index, receipt_index) block_height, status_index, tx_id
         FROM feed_receipts ORDER BY block_height, status_index, receipt_index, received_at),
spends AS (
  SELECT block_height, tx_index, i.kind AS kind,
         '0x' || lower(hex(i.utxo_id.tx_id)) || lpad(lower(printf('%x', i.utxo_id.output_index)), 4, '0') AS utxo
  FROM (SELECT block_height, tx_index, unnest(inputs) AS i FROM txs))
SELECT 'orphan_transaction' AS "check", block_height, tx_index AS position, CAST(NULL AS VARCHAR) AS item
FROM txs WHERE block_height NOT IN (SELECT height FROM feed_blocks)
UNION ALL
SELECT 'missing_status', t.block_height, t.tx_index, NULL FROM txs t
WHERE NOT EXISTS (SELECT 1 FROM sts s WHERE s.block_height = t.block_height AND s.status_index = t.tx_index)
UNION ALL
SELECT 'orphan_status', s.block_height, s.status_index, '0x' || lower(hex(s.tx_id)) FROM sts s
WHERE NOT EXISTS (SELECT 1 FROM txs t WHERE s.block_height = t.block_height AND s.status_index = t.tx_index)
UNION ALL
SELECT 'orphan_receipt', r.block_height, r.status_index, '0x' || lower(hex(r.tx_id)) FROM recs r
WHERE NOT EXISTS (SELECT 1 FROM sts s WHERE s.block_height = r.block_height AND s.status_index = r.status_index)
UNION ALL
SELECT 'duplicate_tx_id', block_height, status_index, '0x' || lower(hex(tx_id)) FROM sts
WHERE tx_id IN (SELECT tx_id FROM sts GROUP BY tx_id HAVING count(*) > 1)
UNION ALL
SELECT 'double_spend', block_height, tx_index, utxo FROM spends
WHERE kind IN ('Contract', 'CoinSigned', 'CoinPredicate')
  AND utxo IN (SELECT utxo FROM spends WHERE kind IN ('Contract', 'CoinSigned', 'CoinPredicate')
               GROUP BY utxo HAVING count(*) > 1)
"""
