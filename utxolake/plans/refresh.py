"""Keeping an exported lake true to the feed: rewriting only the range files whose rows changed.

Rows can land after their heights were exported. Each file has a digest of its rows that does not
depend on their order: their number and the sum of their hashes. The digests of the stored files
and of the rows that belong there now are both grouped sums, so neither side is sorted or joined
row by row, and one small row per file returns. Only files with another digest are written again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.operators.batching import DEFAULT_BATCH_SIZE, batch_of
from utxolake.plans.lake_export import TABLE_ORDER, lake_rows, lake_schema, manifest_frame, write_range_table
from utxolake.sources.feed import Feed, materialize
from utxolake.sources.lake import list_range_files, read_files, table_folder

REFRESH_SCHEMA = "table_name string, start_height bigint, end_height bigint, row_count bigint, object_key string, stale_row_count bigint"
_HEIGHTS = {"feed_blocks": "height", "feed_transactions": "block_height", "feed_statuses": "block_height", "feed_receipts": "block_height"}


def row_digests(rows: DataFrame, keys: list[str]) -> dict[tuple, tuple]:
    """``(rows, sum of hashes)`` by key, over all other columns of ``rows``.

    Rows are hashed as JSON text, which names each field, so a value does not count the same in
    two different columns.
    """
    text = F.to_json(F.struct(*[c for c in rows.columns if c not in keys]))
    hashes = [F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(38,0)")) for seed in (0, 1)]
    grouped = rows.groupBy(*keys).agg(F.count(F.lit(1)), *hashes)
    return {tuple(r[: len(keys)]): tuple(r[len(keys) :]) for r in grouped.collect()}


def batch_ranges(feed: Feed, after_height: int, batch_size: int) -> DataFrame:
    """height, range_start, range_end: the nominal batch of every stored height after ``after_height``."""
    heights = feed.raw("feed_blocks").where(F.col("height") > after_height).select("height").distinct()
    return heights.select("height", *_bounds("height", after_height, batch_size))


def _bounds(height: str, after_height: int, batch_size: int) -> list:
    batch = batch_of(height, after_height, batch_size)
    return [(F.lit(after_height + 1) + batch * batch_size).alias("range_start"),
            (F.lit(after_height) + (batch + 1) * batch_size).alias("range_end")]


def touched_ranges(feed: Feed, since: datetime, after_height: int, batch_size: int) -> set[tuple[int, int]]:
    """Batches with a row that arrived at ``since`` or later; the bound reaches the scans."""
    found = None
    for table, height in _HEIGHTS.items():
        late = feed.raw(table).where((F.col("received_at") >= F.lit(since)) & (F.col(height) > after_height))
        late = late.select(*_bounds(height, after_height, batch_size)).distinct()
        found = late if found is None else found.union(late)
    return {tuple(r) for r in found.distinct().collect()}


def rewrite_changed(feed: Feed, lake_root: str, height_ranges: DataFrame, ranges: set[tuple[int, int]],
                    network: str = "mainnet") -> list[dict]:
    """Write those files of ``ranges`` that the lake lacks or whose rows changed; return one entry
    per written file, with ``stale_row_count``: its rows before, None for a new file."""
    if not ranges:
        return []
    spark = feed.spark
    picked = spark.createDataFrame(sorted(ranges), "range_start bigint, range_end bigint")
    height_ranges = height_ranges.join(picked.drop("range_end"), "range_start", "left_semi")
    distinct = materialize(feed.height_range(min(s for s, _ in ranges), max(e for _, e in ranges)))
    manifest = []
    try:
        for table, rows in lake_rows(distinct).items():
            height, order = TABLE_ORDER[table]
            ranged = rows.drop(*order).join(height_ranges.withColumnRenamed("height", "_h"), F.col(height) == F.col("_h")).drop("_h")
            now = row_digests(ranged, ["range_start", "range_end"])
            stored = {(s, e): path for s, e, path, _ in sorted(list_range_files(spark, table_folder(lake_root, table, network)), key=lambda f: f[3])
                      if (s, e) in ranges}
            before = row_digests(read_files(spark, list(stored.values()), lake_schema(rows, table), table).withColumn(
                "file_name", F.col("_metadata.file_name")), ["file_name"]) if stored else {}
            before = {key: before.get((path.rsplit("/", 1)[1],), (0,)) for key, path in stored.items()}
            changed = [key for key in sorted(ranges) if before.get(key) != now.get(key, (0,))]
            if not changed:
                continue
            those = height_ranges.join(spark.createDataFrame(changed, "range_start bigint, range_end bigint").drop("range_end"), "range_start", "left_semi")
            written = write_range_table(spark, rows, table, those.select("height", "range_start", "range_end"), changed, lake_root, network, write_empty=True)
            for m in written:
                old = before.get((m["start_height"], m["end_height"]))
                manifest.append({**m, "stale_row_count": None if old is None else old[0]})
    finally:
        distinct.release()
    return manifest


def refresh_lake(feed: Feed, lake_root: str, batch_size: int = DEFAULT_BATCH_SIZE, after_height: int = -1,
                 network: str = "mainnet", since: datetime | None = None) -> DataFrame:
    """Bring the range files of fixed-size batches up to date with the feed.

    A file is written if the lake lacks it or if its rows changed; every other file stays
    untouched, so a second run writes nothing. With ``since``, only batches with rows that
    arrived from then on, and batches without a file, are looked at: the work then follows the
    late rows, not the lake. Returns one row per written file.
    """
    spark = feed.spark
    height_ranges = batch_ranges(feed, after_height, batch_size)
    ranges = {tuple(r) for r in height_ranges.select("range_start", "range_end").distinct().collect()}
    if since is not None:
        complete = [{(s, e) for s, e, *_ in list_range_files(spark, table_folder(lake_root, t, network))} for t in TABLE_ORDER]
        ranges = (ranges & touched_ranges(feed, since, after_height, batch_size)) | (ranges - set.intersection(*complete))
    manifest = rewrite_changed(feed, lake_root, height_ranges, ranges, network)
    stale = {m["object_key"]: m["stale_row_count"] for m in manifest}
    rows = [(*r, stale[r.object_key]) for r in manifest_frame(spark, manifest).collect()] if manifest else []
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
