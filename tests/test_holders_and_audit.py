"""Ledgers, address clusters, bridge and supply reports and the lake audit, against plain loops. All rows are made up."""

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from feedrows import b32, block, coin_input, event, make_feed, output, receipt, status, tx
from utxolake.operators import analytics, holders
from utxolake.operators.lake_audit import lake_manifest_audit
from utxolake.operators.running import with_running_total

KINDS = ["CoinSigned", "CoinPredicate", "CoinSigned"]


def hexed(b):
    return None if b is None else "0x" + b.hex()


def busy_feed(spark):
    """One address takes part in every transaction; the last status of each fifth block is missing."""
    pick = random.Random(1)
    rows = {"blocks": [], "transactions": [], "statuses": []}
    for h in range(40):
        rows["blocks"].append(block(h, producer=h % 3))
        for i in range(4):
            ins = [coin_input(pick.choice(KINDS), h, i, pick.randrange(2**64), b32(pick.randrange(2), 1), pick.choice([b32(pick.randrange(60), 5), None])) for _ in range(pick.randrange(4))]
            outs = [output("Coin", b32(1, 5), 2**64 - 1, b32(0, 1)), output("Change", b32(pick.randrange(60), 5), None, b32(1, 1)), output("Variable", None, 3, b32(1, 1))]
            rows["transactions"] += [tx(h, i, inputs=ins, outputs=outs)] * (1 + h % 2)
            if h % 5 or i < 3:
                rows["statuses"].append(status(h, i, 4 * h + i, ok=i != 1))
    paired = {(s["block_height"], s["status_index"]): s for s in rows["statuses"]}
    txs = {(t["block_height"], t["tx_index"]): t for t in rows["transactions"]}
    return rows, [(k, t, paired[k]) for k, t in sorted(txs.items()) if k in paired]


def test_ledger_equals_a_plain_loop(spark):
    rows, paired = busy_feed(spark)
    expected, balance = set(), defaultdict(int)
    for (h, i), t, s in paired:
        moved = defaultdict(lambda: [0, 0])
        for o in t["outputs"]:
            if o["to"]:
                moved[o["to"], o["asset_id"]][0] += int(o["amount"] or 0)
        for x in t["inputs"]:
            if x["owner"]:
                moved[x["owner"], x["asset_id"]][1] += int(x["amount"])
        for key, (received, spent) in moved.items():
            balance[key] += received - spent
            expected.add((hexed(key[0]), hexed(key[1]), h, i, hexed(s["tx_id"]), received, spent, balance[key]))
    ledger = holders.address_asset_ledger(make_feed(spark, **rows), width=7)
    found = [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in ledger.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_clusters_equal_union_find(spark):
    rows, paired = busy_feed(spark)
    parent = {}

    def root(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for _, t, _ in paired:
        owners = [x["owner"] for x in t["inputs"] if x["kind"] == "CoinSigned" and x["owner"]]
        for o in owners:
            a, b = sorted((root(o), root(owners[0])))
            parent[b] = a
    groups = defaultdict(list)
    for a in list(parent):
        groups[root(a)].append(a)
    assert 1 < len(groups) < len(parent)
    found = {tuple(r) for r in holders.cluster_addresses_by_cospending(make_feed(spark, **rows)).collect()}
    assert found == {(hexed(a), hexed(min(g)), len(g)) for g in groups.values() for a in g}


def test_running_total(spark):
    rows = [(k, p, v) for k in "ab" for p, v in zip(range(0, 100, 3), range(50))]
    df = with_running_total(spark.createDataFrame(rows, "k string, p long, v int"), ["k"], "p", "v", "total", width=10)
    assert {(r.k, r.p, r.total) for r in df.collect()} == {(k, p, sum(w for j, q, w in rows if j == k and q <= p)) for k, p, _ in rows}


def test_failures_by_producer_add_up(spark):
    rows, paired = busy_feed(spark)
    feed = make_feed(spark, **rows)
    found = analytics.transaction_status_hourly_by_producer(feed).collect()
    assert len({(r.hour, r.producer) for r in found}) == len(found) == 3
    assert {(r.producer, r.transactions, r.failed, round(r.failure_rate, 9)) for r in found} == {
        (hexed(b32(p, 0xA0)), n, f, round(f / n, 9)) for p in range(3)
        for n, f in [(sum(k[0] % 3 == p for k, _, _ in paired), sum(k[0] % 3 == p and s["status"] == "Failed" for k, _, s in paired))]}


def test_bridge_messages(spark):
    def message(h, i, kind, nonce, amount=5):
        return {**event(h, i, kind, amount), "nonce": nonce}

    n = [b32(k, 3) for k in range(4)]
    events = [message(1, 0, "MessageImported", n[0], 2**64 - 1), message(4, 1, "MessageConsumed", n[0], 1), message(5, 0, "MessageConsumed", n[0], 1),
              message(2, 0, "MessageImported", n[1]), message(3, 0, "MessageConsumed", n[2], 9), message(3, 2, "MessageImported", n[3]),
              message(9, 0, "MessageConsumed", n[3]), message(1, 7, "MessageImported", None), {**event(1, 8, "CoinCreated"), "nonce": n[0]}]
    feed = make_feed(spark, [block(h) for h in range(6)], events=[*events, events[0]])
    found = {r.nonce: tuple(r)[1:] for r in analytics.bridge_message_lifecycle(feed).collect()}
    who = (hexed(b32(9, 0xF1)), hexed(b32(8, 0xF2)))
    assert found == {
        hexed(n[0]): ("consumed", *who, Decimal(2**64 - 1), 1, 2, 1, 4, 180), hexed(n[1]): ("pending", *who, Decimal(5), 1, 0, 2, None, None),
        hexed(n[2]): ("unknown_origin", *who, Decimal(9), 0, 1, None, 3, None), hexed(n[3]): ("consumed", *who, Decimal(5), 1, 1, 3, 9, None)}


def test_minted_supply(spark):
    day = 1440  # blocks of a minute each
    ids = {"contract_id": b32(1, 8), "sub_id": b32(0, 9)}
    receipts = [receipt(1, 0, 0, "Mint", 1, val=Decimal(2**64 - 1), **ids), receipt(1, 0, 1, "Burn", 1, val=Decimal(5), **ids), receipt(1, 0, 2, "Mint", 1, **ids),
                receipt(day + 1, 0, 0, "Burn", 2, val=Decimal(7), **ids), receipt(day + 1, 1, 0, "Mint", 3, val=Decimal(100), **ids),
                receipt(2, 0, 0, "Mint", 4, val=Decimal(1), contract_id=b32(1, 8)), receipt(1, 0, 3, "Log", 1, val=Decimal(3), **ids)]
    keys = [(1, 0, True), (2, 0, True), (day + 1, 0, True), (day + 1, 1, False)]
    feed = make_feed(spark, [block(h) for h in (1, 2, day + 1)], [tx(h, i) for h, i, _ in keys], [status(h, i, 10 + i, ok) for h, i, ok in keys], [*receipts, receipts[0]])
    found = [tuple(str(v) for v in tuple(r)[2:]) for r in analytics.minted_asset_supply_daily(feed).orderBy("day").collect()]
    assert found == [("2026-03-01", str(2**64 - 1), "5", str(2**64 - 6)), ("2026-03-02", "0", "7", str(2**64 - 13))]


def audit(spark, entries, **options):
    rows = [(k, key, 1, None, text) for k, (key, text) in enumerate(entries)]
    df = spark.createDataFrame(rows, "entry bigint, object_key string, size_bytes bigint, modified_at timestamp, content string")
    found = [tuple(r) for r in lake_manifest_audit(df, "v1/mainnet", **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_lake_audit(spark):
    marker = "v1/mainnet/metadata/latest_block_height.txt"
    sound = [(f"v1/mainnet/{t}/{s:010d}-{s + 9:010d}.avro", None) for t in ("blocks", "transactions", "receipts") for s in (1, 11, 21)]
    assert audit(spark, [*sound, (marker, "10"), (marker, "30\n")], batch_size=10) == set()
    assert audit(spark, [], batch_size=10) == set()
    broken = [f for f in sound if f[0] not in ("v1/mainnet/blocks/0000000011-0000000020.avro",)]
    broken += [("v1/mainnet/receipts/11-20.avro", None), ("v1/mainnet/transactions/5-24.avro", None), ("v1/mainnet/blocks/31-40.avro", None),
               ("v1/mainnet/blocks/9-3.avro", None), ("v1/testnet/blocks/11-20.avro", None), ("v1/mainnet/blocks/x11-20.avro", None), (marker, "35")]
    assert audit(spark, broken, batch_size=10) == {
        ("blocks", "missing", 11, 20), ("blocks", "unmarked", 31, 40), ("receipts", "missing", 31, 35), ("transactions", "missing", 31, 35),
        ("receipts", "overlap", 11, 20), ("transactions", "overlap", 5, 24), ("transactions", "misfit", 5, 24)}
