"""Exported lakes that change: late rows, overlapping files and files of other batch sizes. All feeds here are made up."""

import os
from collections import Counter
from datetime import timedelta

import pytest

from compare import norm, spark_rows
from feedrows import T0, b32, block, make_feed, output, receipt, status, tx
from utxolake.operators.export import export_receipts
from utxolake.plans import backfill
from utxolake.plans.compaction import compact_lake
from utxolake.plans.refresh import refresh_lake
from utxolake.sources.feed import Feed
from utxolake.sources.lake import AVRO, list_range_files, owned_heights, table_folder

TABLES = ("blocks", "transactions", "receipts")


def build(spark, heights=range(0, 12)):
    rows = {"blocks": [], "transactions": [], "statuses": [], "receipts": []}
    for h in heights:
        rows["blocks"].append(block(h, genesis=h == 0))
        for i in range(2 if h != 5 else 0):
            tag = 10 * h + i
            rows["transactions"].append(tx(h, i, outputs=[output("Coin", b32(i), 5 + h, b32(1))]))
            rows["statuses"].append(status(h, i, tag))
            rows["receipts"] += [receipt(h, i, k, "Log", tag, id=b32(k)) for k in range(3)]
    return rows


def contents(spark, lake):
    """Rows of each file in their order."""
    out = {}
    for table in TABLES:
        for s, e, path, _ in list_range_files(spark, table_folder(lake, table)):
            out[table, s, e] = [tuple(norm(x) for x in r) for r in spark.read.format(AVRO).load(path).coalesce(1).collect()]
    return out


def times(lake):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(lake) for f in fs if f.endswith(".avro")}


@pytest.mark.parametrize("since", [None, T0 + timedelta(hours=2)])
def test_only_changed_files_are_written(spark, scratch, since):
    rows = build(spark)
    late = timedelta(hours=3)
    moved = {"blocks": [11], "transactions": [2], "receipts": [9]}  # heights whose rows land late
    for table, heights in moved.items():
        for r in rows[table]:
            if r.get("height", r.get("block_height")) in heights:
                r["received_at"] += late
    repeated = {**rows["receipts"][0], "received_at": T0 + late}  # a second delivery changes nothing
    early = {t: [r for r in rs if r["received_at"] < T0 + timedelta(hours=2)] for t, rs in rows.items()}
    rows["receipts"].append(repeated)

    backfill.write_range_files(make_feed(spark, **early), f"{scratch}/lake", 3)
    before = times(f"{scratch}/lake")
    feed = make_feed(spark, **rows)
    written = {(r.table_name, r.start_height, r.end_height): (r.row_count, r.stale_row_count) for r in refresh_lake(feed, f"{scratch}/lake", 3, since=since).collect()}
    # A block's row counts its transactions, so it changes with them.
    assert written == {("blocks", 0, 2): (3, 3), ("blocks", 9, 11): (3, 2), ("transactions", 0, 2): (6, 4), ("transactions", 9, 11): (6, 4),
                       ("receipts", 0, 2): (18, 12), ("receipts", 9, 11): (18, 6)}
    after = times(f"{scratch}/lake")
    assert sum(after[f] != before[f] for f in before) == len(written) and set(after) == set(before)
    backfill.write_range_files(feed, f"{scratch}/whole", 3)
    assert contents(spark, f"{scratch}/lake") == contents(spark, f"{scratch}/whole")
    assert refresh_lake(feed, f"{scratch}/lake", 3, since=since).count() == 0
    assert times(f"{scratch}/lake") == after


def test_missing_files_are_new(spark, scratch):
    rows = build(spark, range(0, 6))
    backfill.write_range_files(make_feed(spark, **{t: [r for r in rs if r.get("height", r.get("block_height")) < 3] for t, rs in rows.items()}), f"{scratch}/lake", 3)
    written = refresh_lake(make_feed(spark, **rows), f"{scratch}/lake", 3, since=T0 + timedelta(days=9)).collect()
    assert {(r.table_name, r.start_height, r.row_count, r.stale_row_count) for r in written} == {
        ("blocks", 3, 3, None), ("transactions", 3, 4, None), ("receipts", 3, 12, None)}


def test_each_height_is_read_once(spark, scratch):
    feed = make_feed(spark, **build(spark))
    for size in (3, 5, 4):
        backfill.write_range_files(feed, f"{scratch}/lake", size)
    assert spark_rows(backfill.lake_read_back(spark, f"{scratch}/lake", 1, 10)) == Counter(
        {k: n for k, n in spark_rows(export_receipts(feed)).items() if 1 <= k[1] <= 10})


def test_compacted_lake_equals_a_direct_export(spark, scratch):
    rows = build(spark)
    rows["receipts"] += [{**r, "receipt_index": r["receipt_index"] + 3} for r in rows["receipts"]]  # equal rows but for their place
    feed = make_feed(spark, **rows)
    for size in (3, 5):
        backfill.write_range_files(feed, f"{scratch}/old", size)
    before = times(f"{scratch}/old")
    written = compact_lake(spark, f"{scratch}/old", f"{scratch}/new", 8).collect()
    assert {(r.table_name, r.start_height, r.end_height, r.row_count) for r in written} == {
        ("blocks", 0, 7, 8), ("blocks", 8, 15, 4), ("transactions", 0, 7, 14), ("transactions", 8, 15, 8), ("receipts", 0, 7, 84), ("receipts", 8, 15, 48)}
    backfill.write_range_files(feed, f"{scratch}/whole", 8)
    whole = contents(spark, f"{scratch}/whole")
    assert [r[0] for r in whole["blocks", 0, 7]] == list(range(8))
    assert contents(spark, f"{scratch}/new") == whole and times(f"{scratch}/old") == before
    compact_lake(spark, f"{scratch}/new", f"{scratch}/again", 8)
    assert contents(spark, f"{scratch}/again") == whole
    with pytest.raises(ValueError):
        compact_lake(spark, f"{scratch}/old", f"{scratch}/old", 8)


def test_owned_heights():
    files = [(0, 9, "a", 1), (5, 14, "b", 2), (7, 8, "c", 3), (20, 29, "d", 1), (20, 29, "e", 1), (40, 49, "f", 9), (30, 60, "g", 1)]
    assert owned_heights(files) == [(0, 4, "a"), (5, 6, "b"), (7, 8, "c"), (9, 14, "b"), (20, 29, "e"), (30, 39, "g"), (40, 49, "f"), (50, 60, "g")]
    assert owned_heights([]) == []


def test_checkpoints_do_not_outlive_the_job(spark, data_dir, scratch):
    def size():
        return sum(len(fs) for d, _, fs in os.walk(spark.conf.get("spark.checkpoint.dir")) if "rdd-" in d)

    before = size()
    backfill.backfill_export_range(Feed(spark, os.path.join(data_dir, "sf0.001")), f"{scratch}/lake", 0, 10**6, batch_size=50)
    assert size() == before
