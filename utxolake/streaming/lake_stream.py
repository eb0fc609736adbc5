"""The resumable stream export: follow the landed feed and publish gap-free, fixed-size height
windows of the blocks, transactions and receipts lake tables, then move the resume marker.

Layout under the lake root::

    v1/{network}/{table}/{start}-{end}.avro     published windows
    metadata/latest_block_height.txt            resume marker (end of the last published window)
    metadata/batch_size.txt                     window size the marker is aligned to
    metadata/window_anchor.txt                  the height windows are counted from
    metadata/taken_in.txt                       time of the newest staged file that published windows include
    _stream/checkpoints/{table}                 Structured Streaming checkpoints
    _stream/staged/{table}/window=k             arrivals, staged by window

Each feed table is read as a stream with its fixed schema and appended to the staging area by
an exactly-once file sink. The block stream's ``foreachBatch`` then publishes, in height order,
every window whose heights are all present and that follows the marker: it writes the three
files (schema-only files included), and only then advances the marker past the window. A crash
between the files and the marker makes the next run rewrite that window under the same keys. A
partial last window is never flushed.

Rows can land after their window was published. Staged files that are newer than those of the run before
tell which published windows they belong to, and of these the files whose rows changed are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators.batching import DEFAULT_BATCH_SIZE
from utxolake.plans.lake_export import manifest_frame, read_text, write_lake_ranges, write_text
from utxolake.plans.refresh import rewrite_changed
from utxolake.schemas import FEED_SCHEMAS
from utxolake.sources.feed import Feed, read_stream
from utxolake.streaming.admission import stage_stream

MARKER = "metadata/latest_block_height.txt"
BATCH_SIZE = "metadata/batch_size.txt"
ANCHOR = "metadata/window_anchor.txt"
TAKEN_IN = "metadata/taken_in.txt"
#: Windows written by one job; a stop loses no more than these.
PUBLISHED_TOGETHER = 32
CHILD_TABLES = {"feed_transactions": "block_height", "feed_statuses": "block_height", "feed_receipts": "block_height"}


def read_marker(spark: SparkSession, lake_root: str) -> int | None:
    text = read_text(spark, f"{lake_root.rstrip('/')}/{MARKER}")
    return int(text.strip()) if text and text.strip() else None


class LakeStream:
    """One run of the stream export over a lake root."""

    def __init__(self, spark: SparkSession, feed_root: str, lake_root: str, after_height: int,
                 batch_size: int, network: str = "mainnet", max_windows: int | None = None,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.feed_root = feed_root
        self.root = lake_root.rstrip("/")
        self.n = batch_size
        self.network = network
        self.max_windows = max_windows
        self.trigger = trigger or {"availableNow": True}
        if "availableNow" not in self.trigger:
            raise ValueError("the export runs to the end of the landed feed; start it again to follow the feed")
        self.max_files = max_files_per_trigger
        self.work = f"{self.root}/_stream"
        self.manifest: list[dict] = []
        self.published = 0
        marker = read_marker(spark, self.root)
        stored_n = read_text(spark, f"{self.root}/{BATCH_SIZE}")
        if stored_n is not None and int(stored_n) != batch_size:
            raise ValueError(f"lake windows are {stored_n} blocks; a run with {batch_size} would overlap them")
        anchor = read_text(spark, f"{self.root}/{ANCHOR}")
        self.anchor = int(anchor) if anchor is not None else (marker if marker is not None else after_height)
        if anchor is None:
            write_text(spark, f"{self.root}/{ANCHOR}", str(self.anchor))
        if stored_n is None:
            write_text(spark, f"{self.root}/{BATCH_SIZE}", str(batch_size))
        self.marker = marker if marker is not None else after_height
        if (self.marker - self.anchor) % self.n != 0:
            raise ValueError("the resume height is not aligned to the lake's windows")

    # ----------------------------------------------------------------- staging
    def staged(self, table: str, from_window: int) -> DataFrame:
        schema = FEED_SCHEMAS[table] + ", window bigint"
        path = f"{self.work}/staged/{table}"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("window") >= from_window)

    # ----------------------------------------------------------------- publishing
    def next_window(self) -> int:
        return (self.marker - self.anchor) // self.n

    def ready_windows(self) -> list[int]:
        """Consecutive full windows starting right after the marker."""
        first = self.next_window()
        counts = {
            r["window"]: r["n"]
            for r in self.staged("feed_blocks", first).groupBy("window")
            .agg(F.count_distinct("height").alias("n")).collect()
        }
        ready, k = [], first
        while counts.get(k) == self.n:
            if self.max_windows is not None and self.published + len(ready) >= self.max_windows:
                break
            ready.append(k)
            k += 1
        return ready

    def window_range(self, k: int) -> tuple[int, int]:
        return self.anchor + 1 + k * self.n, self.anchor + (k + 1) * self.n

    def windows_feed(self, lo: int, hi: int) -> tuple[Feed, DataFrame]:
        """The staged feed of windows lo..hi, and the range of each of its heights."""
        frames = {t: self.staged(t, lo).where(F.col("window") <= hi).drop("window") for t in ["feed_blocks", *CHILD_TABLES]}
        frames["chain_config"] = self.spark.read.schema(FEED_SCHEMAS["chain_config"]).parquet(
            f"{self.feed_root.rstrip('/')}/chain_config.parquet")
        feed = Feed.from_frames(self.spark, **frames)
        w = F.floor((F.col("height") - F.lit(self.anchor) - 1) / self.n)
        return feed, feed.blocks([]).select(
            "height", (F.lit(self.anchor + 1) + w * self.n).cast("bigint").alias("range_start"),
            (F.lit(self.anchor) + (w + 1) * self.n).cast("bigint").alias("range_end"))

    def publish_ready(self) -> bool:
        """Publishes the next few full windows and moves the marker; tells whether there were any."""
        ready = self.ready_windows()[:PUBLISHED_TOGETHER]
        if not ready:
            return False
        feed, height_ranges = self.windows_feed(ready[0], ready[-1])
        ranges = [self.window_range(k) for k in ready]
        self.manifest += write_lake_ranges(feed, height_ranges, ranges, self.root, self.network, write_empty=True)
        for _, end in ranges:
            write_text(self.spark, f"{self.root}/{MARKER}", str(end))
            self.marker = end
        self.published += len(ready)
        return True

    def repair_published(self) -> None:
        """Writes files of published windows again whose rows changed, because some landed only now."""
        taken_in = read_text(self.spark, f"{self.root}/{TAKEN_IN}")
        newest, late = int(taken_in or 0), set()
        for table in ["feed_blocks", *CHILD_TABLES]:
            if _exists(self.spark, f"{self.work}/staged/{table}"):
                written = F.unix_millis("_metadata.file_modification_time")
                arrived = self.staged(table, 0).select("window", written.alias("at")).where(F.col("at") >= int(taken_in or 0))
                for r in arrived.groupBy("window").agg(F.max("at").alias("at")).collect():
                    newest = max(newest, r["at"])
                    late |= {r["window"]} if r["window"] < self.next_window() else set()
        for at in range(0, len(late), PUBLISHED_TOGETHER):
            some = sorted(late)[at : at + PUBLISHED_TOGETHER]
            feed, height_ranges = self.windows_feed(some[0], some[-1])
            self.manifest += rewrite_changed(feed, self.root, height_ranges, {self.window_range(k) for k in some}, self.network)
        write_text(self.spark, f"{self.root}/{TAKEN_IN}", str(newest))

    # ----------------------------------------------------------------- run
    def run(self) -> DataFrame:
        """Stages what landed, mends the published windows it belongs to, and publishes the full ones after them."""
        for table, height_col in {"feed_blocks": "height", **CHILD_TABLES}.items():
            stage_stream(self.spark, self.feed_root, table, f"{self.work}/staged/{table}",
                         f"{self.work}/checkpoints/{table}", self.anchor, self.n, height_col,
                         self.trigger, self.max_files).awaitTermination()
        self.repair_published()
        while self.publish_ready():
            pass
        return manifest_frame(self.spark, self.manifest)


def _exists(spark: SparkSession, path: str) -> bool:
    from utxolake.sources.lake import _fs

    fs, p = _fs(spark, path)
    return fs.exists(p)


def stream_export_lake(
    spark: SparkSession, feed_root: str, lake_root: str, after_height: int = -1,
    batch_size: int = DEFAULT_BATCH_SIZE, network: str = "mainnet", max_windows: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run the stream export until the landed feed is exhausted (``availableNow``) and return one
    row per file written by this run. An existing marker in the lake takes precedence over
    ``after_height``, so a restart never republishes a committed window."""
    return LakeStream(spark, feed_root, lake_root, after_height, batch_size, network, max_windows, trigger).run()


def resume_export_after_stop(
    spark: SparkSession, feed_root: str, lake_root: str, starting_height: int = -1,
    batch_size: int = DEFAULT_BATCH_SIZE, network: str = "mainnet",
) -> DataFrame:
    """Restart the export: the stored marker height, when present, overrides ``starting_height``;
    both are exclusive, so starting at 0 skips the genesis block."""
    return stream_export_lake(spark, feed_root, lake_root, starting_height, batch_size, network)
