"""The integrity audit with every violation planted, header lineage, and quantiles of very large amounts. All rows are made up."""

import json
import math
from decimal import Decimal

from pyspark.sql import functions as F

from feedrows import b32, block, coin_input, contract_input, make_feed, receipt, status, tx
from utxolake.operators.analytics import approx_receipt_amount_quantiles
from utxolake.operators.export import export_block_headers
from utxolake.operators.integrity import check_integrity
from utxolake.sources.feed import Feed


def test_every_violation_is_listed(spark):
    spent = lambda tag, k: coin_input("CoinSigned", tag, k, 5, b32(1), b32(2))
    hexed = lambda b: "0x" + b.hex()
    transactions = [tx(1, 0, inputs=[spent(90, 0), spent(91, 3)]), tx(1, 1), tx(2, 0, inputs=[spent(91, 3), contract_input(92, 1, b32(7))]),
                    tx(3, 0, inputs=[spent(93, 0)]), tx(3, 1), tx(9, 0)]
    statuses = [status(1, 0, 1), status(1, 1, 2), status(2, 0, 3), status(3, 0, 2), status(3, 4, 5), status(9, 0, 6)]
    receipts = [receipt(1, 0, 0, "Log", 1), receipt(3, 7, 0, "Log", 8)]
    feed = make_feed(spark, [block(h) for h in (1, 2, 3)], transactions * 2, statuses * 2, receipts * 2)
    found = sorted((tuple(r) for r in check_integrity(feed).collect()), key=str)
    assert found == sorted([
        ("orphan_transaction", 9, 0, None), ("missing_status", 3, 1, None), ("orphan_status", 3, 4, hexed(b32(5, 0xC0))), ("orphan_receipt", 3, 7, hexed(b32(8, 0xC0))),
        ("duplicate_tx_id", 1, 1, hexed(b32(2, 0xC0))), ("duplicate_tx_id", 3, 0, hexed(b32(2, 0xC0))),
        ("double_spend", 1, 0, hexed(b32(91, 0xC0)) + "0003"), ("double_spend", 2, 0, hexed(b32(91, 0xC0)) + "0003")], key=str)


def test_quantiles_of_amounts_that_doubles_cannot_hold(spark):
    amounts = [2**64 - 1 - 3 * k for k in range(400)] + [2**53 + 1 + 2 * k for k in range(300)]
    receipts = [receipt(1, 0, k, "Transfer", 1, amount=Decimal(a)) for k, a in enumerate(amounts)]
    (row,) = approx_receipt_amount_quantiles(make_feed(spark, [block(1)], [tx(1, 0)], [status(1, 0, 1)], receipts)).collect()
    ranks = {a: k for k, a in enumerate(sorted(amounts), 1)}
    assert row.n == 700
    for share, found in ((0.5, row.p50), (0.99, row.p99)):
        assert abs(ranks[int(found)] - math.ceil(share * 700)) <= 7


def test_headers_keep_values_without_a_place(spark, scratch):
    feed = make_feed(spark, [block(h) for h in range(3)])
    raw = feed.raw("feed_blocks").withColumn("shard", F.when(F.col("height") != 1, F.col("height") + 70)).withColumn("note", F.when(F.col("height") == 2, "new"))
    raw.write.parquet(f"{scratch}/feed_blocks.parquet")
    rows = {r.height: r for r in export_block_headers(Feed(spark, scratch)).collect()}
    assert {h: r.rescuedData and json.loads(r.rescuedData) for h, r in rows.items()} == {0: {"shard": 70}, 1: None, 2: {"shard": 72, "note": "new"}}
    r = rows[1]
    assert (bytes(r.applicationHash), r.consensusParametersVersion, r.daHeight, bytes(r.eventInboxRoot), bytes(r.id), bytes(r.messageOutboxRoot), r.messageReceiptCount,
            bytes(r.prevRoot), r.stateTransitionBytecodeVersion, r.time, r.transactionsCount, bytes(r.transactionsRoot), r.version) == (
        b32(1, 1), 1, 1001, b32(1, 2), b32(1, 0xB0), b32(1, 3), 0, b32(1, 4), 1, 1772323260, 0, b32(1, 5), "V1")
    assert scratch in r.sourceFilePath
