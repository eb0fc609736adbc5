"""Batch exports of the lake tables: bounded backfills, fixed batches, hourly partitions, and
reading the lake back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions.exprs import utc_day
from utxolake.operators.batching import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_MAX_BYTES,
    balanced_batch_columns,
    batch_of,
    block_sizes,
    split_parts,
)
from utxolake.operators.lookups import check_range
from utxolake.plans.lake_export import (
    remove_written,
    lake_rows,
    lake_schema,
    manifest_frame,
    ranges_of_heights,
    write_lake_ranges,
)
from utxolake.schemas import FEED_SCHEMAS
from utxolake.sources.feed import Feed, materialize
from utxolake.sources.lake import AVRO, avro_schema, read_lake_range


def backfill_export_range(
    feed: Feed,
    lake_root: str,
    start: int,
    end: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_bytes: int = DEFAULT_MAX_BYTES,
    network: str = "mainnet",
) -> DataFrame:
    """Export heights start..end to the three lake tables in balanced, size-capped batches.

    The feed is read and deduplicated once (persisted) for all three tables; batches are the
    balanced batches over the lowest..highest present height, halved until each part's
    transaction bytes fit ``max_bytes``. No resume marker is read or written.
    """
    check_range(start, end)
    spark = feed.spark
    f = materialize(feed.height_range(start, end))
    try:
        heights = f.blocks([]).select("height")
        bounds = heights.agg(F.min("height").alias("lo"), F.max("height").alias("hi")).first()
        if bounds["lo"] is None:
            return manifest_frame(spark, [])
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        batch_start = balanced_batch_columns(lo, hi, batch_size)[0]
        sized = heights.join(block_sizes(f), "height", "left").select(
            "height", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), batch_start)
        parts = split_parts(sized, max_bytes).select(
            F.col("start_height").alias("range_start"), F.col("end_height").alias("range_end"))
        parts = spark.createDataFrame(parts.collect(), "range_start bigint, range_end bigint")
        manifest = []
        while True:
            ranges = [(r["range_start"], r["range_end"]) for r in parts.collect()]
            if not ranges:
                break
            written = write_lake_ranges(f, ranges_of_heights(heights, parts), ranges, lake_root, network, write_empty=True)
            oversized = _oversized_ranges(spark, lake_root, written, max_bytes)
            splittable = _halve_ranges(heights, oversized)
            keep = [m for m in written if (m["start_height"], m["end_height"]) not in splittable["done"]]
            manifest += keep
            for m in written:
                if (m["start_height"], m["end_height"]) in splittable["done"]:
                    remove_written(spark, f"{lake_root.rstrip('/')}/{m['object_key']}")
            if not splittable["parts"]:
                break
            parts = spark.createDataFrame(splittable["parts"], "range_start bigint, range_end bigint")
        return manifest_frame(spark, manifest)
    finally:
        f.release()


def _oversized_ranges(spark: SparkSession, lake_root: str, written: list[dict], max_bytes: int) -> set:
    """Ranges with a written file larger than ``max_bytes``."""
    from utxolake.sources.lake import _fs

    out = set()
    for m in written:
        fs, p = _fs(spark, f"{lake_root.rstrip('/')}/{m['object_key']}")
        if fs.getFileStatus(p).getLen() > max_bytes:
            out.add((m["start_height"], m["end_height"]))
    return out


def _halve_ranges(heights: DataFrame, ranges: set) -> dict:
    """Split each range holding more than one block into its first (count div 2) blocks and the
    rest, for all given ranges in one job: heights are ranked within their range (a window per
    range, which holds at most one batch of heights), and only the split points come back."""
    from pyspark.sql import Window

    if not ranges:
        return {"done": set(), "parts": []}
    spark = heights.sparkSession
    r = spark.createDataFrame(sorted(ranges), "range_start bigint, range_end bigint")
    from utxolake.plans.lake_export import ranges_of_heights

    ranked = ranges_of_heights(heights, r).withColumn(
        "k", F.row_number().over(Window.partitionBy("range_start").orderBy("height")))
    sizes = ranked.groupBy("range_start", "range_end").agg(F.count(F.lit(1)).alias("n"))
    cuts = ranked.join(sizes, ["range_start", "range_end"]).where(
        (F.col("n") > 1) & F.col("k").isin(F.floor(F.col("n") / 2), F.floor(F.col("n") / 2) + 1, F.col("n"), F.lit(1)))
    by_range: dict = {}
    for row in cuts.collect():
        by_range.setdefault((row["range_start"], row["range_end"]), {})[row["k"]] = (row["height"], row["n"])
    parts, done = [], set()
    for key, marks in by_range.items():
        n = next(iter(marks.values()))[1]
        mid = n // 2
        done.add(key)
        parts += [(marks[1][0], marks[mid][0]), (marks[mid + 1][0], marks[n][0])]
    return {"done": done, "parts": parts}


def write_range_files(
    feed: Feed,
    lake_root: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    after_height: int = -1,
    network: str = "mainnet",
    local: bool = False,
) -> DataFrame:
    """One file per table and fixed-size batch after ``after_height`` (partial batches too),
    named by the batch's nominal range; rewriting a range replaces its file."""
    spark = feed.spark
    f = materialize(feed.height_range(after_height + 1, None))
    try:
        heights = f.blocks([]).select("height")
        batch = batch_of("height", after_height, batch_size)
        height_ranges = heights.select(
            "height",
            (F.lit(after_height + 1) + batch * batch_size).alias("range_start"),
            (F.lit(after_height) + (batch + 1) * batch_size).alias("range_end"),
        )
        ranges = [(r["range_start"], r["range_end"]) for r in
                  height_ranges.select("range_start", "range_end").distinct().collect()]
        manifest = write_lake_ranges(f, height_ranges, ranges, lake_root, network, pad=True, local=local, write_empty=True)
    finally:
        f.release()
    out = manifest_frame(spark, manifest)
    return out.select(
        "table_name",
        F.floor((F.col("start_height") - F.lit(after_height) - 1) / batch_size).cast("bigint").alias("batch"),
        "object_key", "row_count",
    )


def hourly_partitioned_export(feed: Feed, out_root: str) -> DataFrame:
    """Write the three lake tables under ``table/year=/month=/day=/hour=`` of block time (UTC)
    and return the row count of every non-empty partition, read back from what was written.

    The whole feed is not persisted: each table reads the others only for pruned key columns
    (transaction positions, status ids, block context), so re-reading them is cheaper than
    spilling the full distinct feed to executor disks.
    """
    spark = feed.spark
    for table, df in lake_rows(feed).items():
        t = F.col("time") if table == "blocks" else F.col("blockTime")
        day = utc_day(t)
        order = [c for c in df.columns if c.startswith("_")]
        out = df.drop(*order).select(
            "*", F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
            F.pmod(F.floor(t / 3600), F.lit(24)).cast("int").alias("hour"))
        schema = lake_schema(df, table)
        (
            out.hint("rebalance", "year", "month", "day", "hour")
            .write.format(AVRO).option("avroSchema", avro_schema(schema, table))
            .option("compression", "deflate").option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month", "day", "hour")
            .mode("overwrite").save(f"{out_root.rstrip('/')}/{table}")
        )
    counts = None
    for table in ("blocks", "transactions", "receipts"):
        c = (
            spark.read.format(AVRO).load(f"{out_root.rstrip('/')}/{table}")
            .groupBy("year", "month", "day", "hour").count()
            .select(F.lit(table).alias("table_name"), "year", "month", "day", "hour",
                    F.col("count").alias("row_count"))
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def lake_schemas(spark: SparkSession) -> dict:
    """The fixed reader schema of each lake table."""
    empty = Feed.from_frames(spark, **{name: spark.createDataFrame([], ddl) for name, ddl in FEED_SCHEMAS.items()})
    empty.__dict__["base_asset_id"] = bytes(32)
    return {table: lake_schema(rows, table) for table, rows in lake_rows(empty).items()}


def lake_read_back(spark: SparkSession, lake_root: str, start: int, end: int, network: str = "mainnet") -> DataFrame:
    """Receipts lake rows with start <= blockHeight <= end, from the overlapping files only."""
    check_range(start, end)
    return read_lake_range(spark, lake_root, "receipts", lake_schemas(spark)["receipts"], start, end, "blockHeight", network)
