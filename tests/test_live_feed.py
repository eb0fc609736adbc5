"""Files that land while a stream runs, strict wire documents, and days in other time zones. All rows are made up."""

import os
import shutil

from pyspark.sql import functions as F

from compare import spark_rows
from utxolake import jobs
from utxolake.functions import wire
from utxolake.operators.utxo import utxo_state
from utxolake.sources.feed import Feed
from utxolake.sources.lake import AVRO
from utxolake.streaming import lake_stream, utxo_log


def split_feed(data_dir, scratch, spark):
    """A feed whose second half of heights can be landed later."""
    source, root = os.path.join(data_dir, "sf0.001"), f"{scratch}/feed"
    os.makedirs(root)
    shutil.copy(f"{source}/chain_config.parquet", root)
    columns = {"feed_blocks": "height", "feed_transactions": "block_height", "feed_statuses": "block_height", "feed_receipts": "block_height", "feed_events": "block_height"}

    def land(condition, tables=None):
        for table, height in columns.items() if tables is None else [(t, columns[t]) for t in tables]:
            spark.read.parquet(f"{source}/{table}.parquet").where(condition.format(height)).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")

    return root, land


def test_blocks_that_land_during_an_export_keep_their_transactions(spark, data_dir, scratch, monkeypatch):
    root, land = split_feed(data_dir, scratch, spark)
    land("{} <= 5")
    staged, plain = [], lake_stream.stage_stream

    def stage_then_land(session, feed, table, *rest):
        query = plain(session, feed, table, *rest)
        query.awaitTermination()
        if not staged:
            land("{} > 5")
        staged.append(table)
        return query

    monkeypatch.setattr(lake_stream, "stage_stream", stage_then_land)
    for _ in range(2):
        lake_stream.stream_export_lake(spark, root, f"{scratch}/lake", -1, 2).count()
    whole = lake_stream.stream_export_lake(spark, root, f"{scratch}/other", -1, 2)
    rows = lambda lake: spark.read.format(AVRO).load(f"{lake}/v1/mainnet/transactions").count()
    assert staged[0] == "feed_blocks" and whole.count() > 3
    assert rows(f"{scratch}/lake") == rows(f"{scratch}/other") > 0


def test_rows_that_land_after_their_window_reach_the_lake(spark, data_dir, scratch):
    root, land = split_feed(data_dir, scratch, spark)
    children = ["feed_transactions", "feed_statuses", "feed_receipts", "feed_events"]
    land("{} >= 0", ["feed_blocks"])
    land("{} in (0, 3, 7)", children)
    first = {r.object_key: r.row_count for r in lake_stream.stream_export_lake(spark, root, f"{scratch}/lake", -1, 4).collect()}
    land("{} not in (0, 3, 7)", children)
    second = {r.object_key: r.row_count for r in lake_stream.stream_export_lake(spark, root, f"{scratch}/lake", -1, 4).collect()}
    whole = {r.object_key: r.row_count for r in lake_stream.stream_export_lake(spark, root, f"{scratch}/other", -1, 4).collect()}
    assert first != whole and first | second == whole
    for table in ("blocks", "transactions", "receipts"):
        lakes = [spark_rows(spark.read.format(AVRO).load(f"{scratch}/{lake}/v1/mainnet/{table}")) for lake in ("lake", "other")]
        assert lakes[0] == lakes[1]
    assert lake_stream.stream_export_lake(spark, root, f"{scratch}/lake", -1, 4).count() == 0


def test_utxo_log_equals_a_batch_fold(spark, data_dir, scratch):
    """Rows land in five parts, statuses before their transactions; two segments make one of the next level."""
    root, land = split_feed(data_dir, scratch, spark)
    parts = [("{} < 4", None), ("{} >= 4", ["feed_statuses"]), ("{} between 4 and 8", ["feed_transactions", "feed_blocks"]), ("{} > 8", ["feed_transactions"]), ("{} > 8", ["feed_blocks"])]
    written = {}
    for condition, tables in parts:
        land(condition, tables)
        state = utxo_log.stream_upsert_utxo_state(spark, root, f"{scratch}/out", fan=2)
        files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{scratch}/out/utxo_log") for f in fs if f.endswith(".parquet")}
        assert written.items() <= files.items()  # older segments stay as they are
        written = files
    assert spark_rows(state) == spark_rows(utxo_state(Feed(spark, os.path.join(data_dir, "sf0.001"))))
    log = utxo_log.UtxoLog(spark, f"{scratch}/out", 2)
    assert log.live()[0][0] > 0
    last = spark.read.parquet(log.path(0, len(parts) - 1))
    log.append(spark.createDataFrame(last.collect(), last.schema), len(parts) - 1)  # a replayed micro-batch
    assert spark_rows(log.state()) == spark_rows(state)


def test_wire_numbers_and_ids(spark):
    payloads = ['{"amount": "000000000000000000000012"}', '{"amount": 7.0}', '{"amount": "12\\n"}', '{"amount": 18446744073709551615}', '{"amount": 7}']
    rows = [(k, "s", "receipt", p, None) for k, p in enumerate(payloads)]
    records = wire.parsed_records(spark.createDataFrame(rows, "seq long, subject string, entity string, payload string, published_at timestamp"))
    got = {r["seq"]: (r["value"] is not None and int(r["value"]), r["ok"]) for r in wire.clean_unsigned_columns(records).collect()}
    assert got == {0: (12, True), 1: (False, False), 2: (False, False), 3: (2**64 - 1, True), 4: (7, True)}


def test_days_are_utc_in_any_session(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            days = jobs.producer_block_counts(spark, folder).select(F.col("day").cast("string"), "producer", "blocks")
            hours = jobs.transaction_status_hourly(spark, folder).select(F.unix_timestamp("hour"), "type", "transactions")
            found.append((sorted(map(tuple, days.collect())), sorted(map(tuple, hours.collect()))))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2]
