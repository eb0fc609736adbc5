"""Jobs without reference SQL, checked against brute-force Python over the collected rows."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from feedrows import b32, block, make_feed, receipt, status, tx
from utxolake.functions.exprs import TAI64_UNIX_OFFSET
from utxolake.operators import analytics, conversions, lookups, normalize, wire_json
from utxolake.sources.feed import Feed


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("odd tables missing")
    return Feed(spark, root)


def test_active_addresses_within_three_percent(feed):
    exact = {}
    for r in analytics.coin_addresses_by_day(feed).collect():
        exact.setdefault(r.day, set()).add(bytes(r.address))
    est = {r.day: r.active_estimate for r in analytics.approx_daily_active_addresses(feed).collect()}
    assert set(est) == set(exact)
    for day, addrs in exact.items():
        assert abs(est[day] - len(addrs)) <= 0.03 * len(addrs)


def test_quantiles_are_amounts_within_rank_tolerance(feed):
    groups = {}
    for r in feed.paired_receipts(["receipt_type", "amount"]).where(F.col("amount").isNotNull()).collect():
        groups.setdefault(r.receipt_type, []).append(int(r.amount))
    names = {"Call": "call", "Transfer": "transfer", "TransferOut": "transfer_out", "MessageOut": "message_out"}
    rows = analytics.approx_receipt_amount_quantiles(feed).collect()
    assert {r.receipt_type for r in rows} == {names[k] for k in groups}
    for r in rows:
        values = sorted(groups[{v: k for k, v in names.items()}[r.receipt_type]])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, int(r.p50)), (0.99, int(r.p99))):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_wire_json_round_trip(feed):
    docs = {(bytes(r.tx_id), r.receipt_index): json.loads(r.json) for r in wire_json.encode_wire_json(feed).collect()}
    recs = {(bytes(r.tx_id), r.receipt_index): r for r in normalize.normalize_receipts(feed).collect()}
    assert set(docs) == set(recs)
    for key, rec in recs.items():
        doc = docs[key]
        assert doc["type"] == rec.type
        if rec.amount is not None:
            assert doc["amount"] == str(rec.amount)
        if rec.id is not None:
            assert doc["id"] == "0x" + bytes(rec.id).hex()
        if rec.type in ("return_data", "log_data", "message_out"):
            assert "data" in doc and (doc["data"] is None) == (rec.data is None)
        if rec.type == "panic":
            assert isinstance(doc["reason"], int)


def test_page_by_cursor_matches_sorted_order(feed):
    keys = sorted((r.block_height, r.tx_index, r.receipt_index) for r in feed.paired_receipts([]).collect())
    after = keys[10]
    before = keys[40]
    page = lookups.page_by_cursor(feed, after="-".join(map(str, after)), limit=7).orderBy("rank").collect()
    assert [(r.block_height, r.tx_index, r.receipt_index) for r in page] == keys[11:18]
    assert [r.rank for r in page] == list(range(1, 8))
    page = lookups.page_by_cursor(feed, before="-".join(map(str, before)), limit=5).orderBy("rank").collect()
    assert [(r.block_height, r.tx_index, r.receipt_index) for r in page] == keys[35:40]
    both = lookups.page_by_cursor(feed, after="-".join(map(str, after)), before="-".join(map(str, before)), limit=100)
    assert both.count() == 29


def test_time_comparisons(feed):
    times = {r.height: r.block_time for r in lookups.blocks_between_times(feed, "after", dt.datetime(1970, 1, 1)).collect()}
    ordered = sorted(set(times.values()))
    t1, t2 = ordered[3], ordered[-3]
    expect = {
        "after": lambda t: t > t1, "before": lambda t: t < t1, "equal": lambda t: t == t1,
        "at_or_after": lambda t: t >= t1, "at_or_before": lambda t: t <= t1,
        "between": lambda t: t1 <= t <= t2, "strictly_between": lambda t: t1 < t < t2,
    }
    for op, pred in expect.items():
        got = {r.height for r in lookups.blocks_between_times(feed, op, t1, t2).collect()}
        assert got == {h for h, t in times.items() if pred(t)}, op
    assert lookups.blocks_between_times(feed, "between", t2, t1).count() == 0


def test_recent_days_includes_future(spark):
    blocks = [block(h) for h in range(5)]
    txs = [tx(h, 0) for h in range(5)]
    sts = [status(h, 0, h) for h in range(5)]
    f = make_feed(spark, blocks=blocks, transactions=txs, statuses=sts)
    now = dt.datetime.fromtimestamp(1_772_323_200 + 120, tz=dt.timezone.utc)
    got = sorted(r.block_height for r in lookups.transactions_in_recent_days(f, 0, now).collect())
    assert got == [2, 3, 4]


def test_time_offsets_vectors(spark):
    b = block(0)
    b["header"]["time"] = TAI64_UNIX_OFFSET + 1000
    b["received_at"] = dt.datetime(1970, 1, 1, 0, 25, 0, 123456, tzinfo=dt.timezone.utc)
    f = make_feed(spark, blocks=[b])
    for n, unit, secs in [(500, "seconds", 1500), (5, "minutes", 1300), (1, "hours", 4600), (1, "days", 87400)]:
        row = conversions.add_time_offsets(f, n, unit).first()
        assert int(row.shifted_time.timestamp()) == secs
    row = conversions.add_time_offsets(f, 1, "days").first()
    assert row.delay_secs == 500 and row.delay_ms == 500123


def test_labels(spark):
    txs = [tx(1, 0, "Script"), tx(1, 1, "Upgrade", upgrade_purpose={"kind": "StateTransition", "root": b32(7, 1)})]
    sts = [status(1, 0, 1), status(1, 1, 2)]
    recs = [receipt(1, 0, 0, "Panic", 1, id=b32(1, 2), reason=2, instruction=77),
            receipt(1, 0, 1, "Panic", 1, id=b32(1, 2), reason=200, instruction=1),
            receipt(1, 0, 2, "ScriptResult", 1, result="Panic")]
    f = make_feed(spark, blocks=[block(1)], transactions=txs, statuses=sts, receipts=recs)
    rows = {(r.source, r.position): r for r in conversions.label_outcomes(f).collect()}
    assert rows[("panic", 0)].label == '{"reason":2,"instruction":77}' and rows[("panic", 0)].name == "OutOfGas"
    assert rows[("panic", 1)].name is None
    assert rows[("script_result", 2)].label == "panic"
    assert rows[("upgrade", None)].label == "0x" + b32(7, 1).hex()


def test_utxo_keys_round_trip(feed):
    for r in conversions.add_utxo_keys(feed).collect():
        assert bytes(r.parsed_tx_id) == bytes(r.utxo_key)[:32]
        assert r.parsed_index == int.from_bytes(bytes(r.utxo_key)[32:], "big")
        assert r.utxo_text == "0x" + bytes(r.utxo_key).hex() and len(r.utxo_text) == 70
