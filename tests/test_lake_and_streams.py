"""Lake files and streams: read-back equals export, the size cap holds, a stopped and resumed
stream writes what one run writes, and streaming upserts converge to the batch model."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import norm, spark_rows
from utxolake.operators.batching import find_height_gaps
from utxolake.operators.export import export_blocks, export_receipts
from utxolake.plans import backfill, model
from utxolake.sources.feed import Feed
from utxolake.sources.lake import AVRO, list_range_files, table_folder
from utxolake.streaming import lake_stream, upserts


@pytest.fixture(scope="module")
def root(data_dir):
    path = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 missing")
    return path


def lake_files(spark, lake, table):
    return sorted(list_range_files(spark, table_folder(lake, table)))


def test_backfill_read_back_and_cap(spark, root, scratch):
    feed = Feed(spark, root)
    lake = f"{scratch}/lake"
    cap = 30000
    manifest = backfill.backfill_export_range(feed, lake, 0, 10**6, batch_size=5, max_bytes=cap).collect()
    assert {m.table_name for m in manifest} == {"blocks", "transactions", "receipts"}
    for m in manifest:
        size = os.path.getsize(f"{lake}/{m.object_key}")
        assert size <= cap or m.start_height == m.end_height or \
            spark.read.format(AVRO).load(f"{lake}/{m.object_key}").select("height" if m.table_name == "blocks"
                                                                          else "blockHeight").distinct().count() == 1
    back = spark_rows(backfill.lake_read_back(spark, lake, 0, 10**6))
    assert back == spark_rows(export_receipts(feed))
    again = backfill.backfill_export_range(feed, lake, 0, 10**6, batch_size=5, max_bytes=cap).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, manifest))
    assert spark_rows(backfill.lake_read_back(spark, lake, 0, 10**6)) == back


def test_read_back_prefers_one_name_per_range(spark, root, scratch):
    feed = Feed(spark, root)
    lake = f"{scratch}/lake"
    backfill.backfill_export_range(feed, lake, 0, 10**6, batch_size=100)
    folder = table_folder(lake, "receipts")
    (s, e, path, _), = list_range_files(spark, folder)
    with open(path.replace("file:", ""), "rb") as src, open(f"{folder}/{s}-{e}.avro", "wb") as dst:
        dst.write(src.read())
    assert backfill.lake_read_back(spark, lake, s, e).count() == export_receipts(feed).count()


def read_window_files(spark, lake):
    out = {}
    for table in ("blocks", "transactions", "receipts"):
        for s, e, path, _ in lake_files(spark, lake, table):
            out[(table, s, e)] = Counter(tuple(norm(x) for x in r) for r in spark.read.format(AVRO).load(path).collect())
    return out


def test_stream_export_resume_equals_one_run(spark, root, scratch):
    one = lake_stream.stream_export_lake(spark, root, f"{scratch}/one", -1, 3).collect()
    first = lake_stream.stream_export_lake(spark, root, f"{scratch}/two", -1, 3, max_windows=1).collect()
    second = lake_stream.resume_export_after_stop(spark, root, f"{scratch}/two", 0, 3).collect()
    assert sorted(map(tuple, first + second)) == sorted(map(tuple, one))
    assert read_window_files(spark, f"{scratch}/one") == read_window_files(spark, f"{scratch}/two")
    gaps = [r.first_height for r in find_height_gaps(Feed(spark, root), -1).collect() if r.kind == "gap"]
    stop = min(gaps) if gaps else None
    last_end = max(m.end_height for m in one) if one else -1
    assert stop is None or last_end < stop
    with open(f"{scratch}/one/metadata/latest_block_height.txt") as f:
        assert int(f.read()) == last_end
    blocks = export_blocks(Feed(spark, root)).where(F.col("height") <= last_end)
    published = spark.read.format(AVRO).load(f"{scratch}/one/v1/mainnet/blocks")
    assert spark_rows(published) == spark_rows(blocks)


def test_resume_rejects_other_window_size(spark, root, scratch):
    lake_stream.stream_export_lake(spark, root, f"{scratch}/lake", -1, 3, max_windows=1)
    with pytest.raises(ValueError):
        lake_stream.stream_export_lake(spark, root, f"{scratch}/lake", -1, 4)


def test_stream_upsert_relational_equals_batch(spark, root, scratch):
    counts = {r.table_name: r.row_count for r in upserts.stream_upsert_relational(spark, root, f"{scratch}/s").collect()}
    batch = {r.table_name: r.row_count for r in model.build_relational_model(Feed(spark, root), f"{scratch}/b").collect()}
    assert counts == batch
    for name in ("transactions", "inputs", "receipts", "utxos", "predicates", "messages"):
        if batch[name] == 0:
            continue
        s = spark.read.parquet(f"{scratch}/s/{name}").drop("hb", "kb", "updated_at", "created_at")
        b = spark.read.parquet(f"{scratch}/b/{name}").drop("updated_at", "created_at")
        assert spark_rows(s.select(*b.columns)) == spark_rows(b), name


def test_hourly_partitions_hold_every_row(spark, root, scratch):
    from utxolake.operators.export import export_transactions

    feed = Feed(spark, root)
    counts = backfill.hourly_partitioned_export(feed, f"{scratch}/hourly").collect()
    totals = {}
    for r in counts:
        totals[r.table_name] = totals.get(r.table_name, 0) + r.row_count
        assert os.path.isdir(f"{scratch}/hourly/{r.table_name}/year={r.year}/month={r.month}/day={r.day}/hour={r.hour}")
    assert totals == {"blocks": export_blocks(feed).count(), "transactions": export_transactions(feed).count(),
                      "receipts": export_receipts(feed).count()}


def test_block_feed_stream_equals_batch(spark, root, scratch):
    from utxolake.operators.normalize import read_block_feed, read_block_feed_stream

    stream = read_block_feed_stream(spark, root, after_height=2)
    q = (stream.writeStream.format("memory").queryName("block_feed_check").outputMode("complete")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark_rows(spark.table("block_feed_check"))
    assert got == spark_rows(read_block_feed(Feed(spark, root), after_height=2))


def test_streamed_admission_equals_batch(spark, root, scratch):
    from utxolake.streaming.admission import admit_contiguous_stream, admitted_blocks

    got = spark_rows(admit_contiguous_stream(spark, root, f"{scratch}/adm", -1, 4))
    want = spark_rows(admitted_blocks(Feed(spark, root).raw("feed_blocks"), -1))
    assert got == want and sum(got.values()) > 0
