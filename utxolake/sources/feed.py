"""Typed access to the landed block feed.

The feed is a set of tables (``feed_blocks``, ``feed_transactions``, ``feed_statuses``,
``feed_receipts``, ``feed_events``, ``chain_config``, ``wire_records``) stored as Parquet under
one root folder, each named ``{table}.parquet`` (a file or a folder of part files).

Deliveries repeat: a block can land twice, as an exact copy or with a later ``received_at``, and
its transactions, statuses, receipts and events repeat with it. Every accessor here returns the
distinct rows, one per natural key. All block-scoped tables are hash-partitioned on the block
height before deduplication, so the dedupe, the transaction/status pairing, the receipt join and
the block-time join all reuse that one shuffle per table.
"""

from __future__ import annotations

from functools import cached_property
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.schemas import FEED_SCHEMAS

STATUS_COLUMNS = ("tx_id", "status", "reason", "total_gas", "total_fee")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one feed table with its fixed schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one feed table with its fixed schema.

    A table stored as a folder streams its part files as they land; a table stored as a single
    file is streamed by watching the root folder for that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _select(df: DataFrame, cols: Iterable[str] | None, keep: Iterable[str]) -> DataFrame:
    if cols is None:
        return df
    wanted = list(dict.fromkeys([*keep, *cols, "received_at"]))
    return df.select(*wanted)


def earliest_per_key(df: DataFrame, keys: list[str], partition_col: str = "block_height") -> DataFrame:
    """One row per key: the earliest delivered copy (``received_at`` dropped).

    The table is hash-partitioned on ``partition_col`` (a prefix of the key), so the grouping,
    and every later join on that column, need no further shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != "received_at"]
    grouped = df.repartition(partition_col).groupBy(*keys)
    if not others:
        return grouped.agg(F.min("received_at").alias("_first")).select(*keys)
    kept = grouped.agg(F.min_by(F.struct(*others), "received_at").alias("_kept"))
    return kept.select(*keys, "_kept.*")


def co_partition_on_height(spark: SparkSession) -> None:
    """Let joins reuse the block-height partitioning of the feed.

    Every block-scoped table is hash-partitioned on block height once, when it is deduplicated.
    Joins on (block_height, position) or (block_height, status_index) are then already
    co-partitioned; Spark re-shuffles them unless it may co-partition on a subset of the join
    keys. Blocks bound the rows per height, so height alone spreads the work evenly.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


class Feed:
    """The distinct rows of the feed tables, from files or from given DataFrames."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        co_partition_on_height(spark)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Feed":
        """A feed over DataFrames already in hand (tests, micro-batches, staged tables)."""
        return cls(spark, None, frames)

    def keys_matching(self, name: str, condition, keys: list[str]) -> "Feed":
        """The same feed with table ``name`` cut to the keys that have at least one delivered
        copy satisfying ``condition``. The condition is pushed to the scan; the later
        deduplication still picks each key's copy among all of its deliveries, so a lookup
        gives the same rows as filtering the distinct table."""
        raw = self.raw(name)
        hits = raw.where(condition).select(*keys).distinct()
        return self.with_frames(**{name: raw.join(hits, keys, "left_semi")})

    def with_frames(self, **frames: DataFrame) -> "Feed":
        """The same feed with some raw tables replaced (for example, pre-filtered)."""
        return Feed(self.spark, self.root, {**self._frames, **frames})

    def height_range(self, start: int | None = None, end: int | None = None) -> "Feed":
        """The same feed with every block-scoped table cut to ``start <= height <= end``.

        The bounds are plain column predicates on the raw tables, so they reach the Parquet scan.
        """
        def cut(name: str, c: str) -> DataFrame:
            df = self.raw(name)
            if start is not None:
                df = df.where(F.col(c) >= start)
            if end is not None:
                df = df.where(F.col(c) <= end)
            return df

        frames = {"feed_blocks": cut("feed_blocks", "height")}
        for name in ("feed_transactions", "feed_statuses", "feed_receipts", "feed_events"):
            if self.root is not None or name in self._frames:
                frames[name] = cut(name, "block_height")
        return self.with_frames(**frames)

    # ----------------------------------------------------------------- raw tables
    def raw(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            raise KeyError(f"feed table {name} was not given")
        return read_table(self.spark, self.root, name)

    @cached_property
    def base_asset_id(self) -> bytes:
        """The chain's base asset id; chain_config holds one row and never grows."""
        row = self.raw("chain_config").select("base_asset_id").limit(1).collect()
        if not row:
            raise ValueError("chain_config has no row")
        return bytes(row[0]["base_asset_id"])

    # ----------------------------------------------------------------- distinct rows
    def blocks(self, cols: Iterable[str] | None = None, with_source_file: bool = False) -> DataFrame:
        """One row per height: the earliest delivery, with ``received_at`` its arrival time
        and ``deliveries`` the number of rows that landed for the height."""
        df = self.raw("feed_blocks")
        if with_source_file:
            df = df.withColumn("source_file_path", F.col("_metadata.file_path"))
        payload = [c for c in df.columns if c not in ("height", "received_at")]
        if cols is not None:
            wanted = set(cols) | ({"source_file_path"} if with_source_file else set())
            payload = [c for c in payload if c in wanted]
        agg = [F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries")]
        if payload:
            agg.append(F.min_by(F.struct(*payload), "received_at").alias("_kept"))
        out = df.groupBy("height").agg(*agg)
        if payload:
            out = out.select("height", "received_at", "deliveries", "_kept.*")
        return out

    def transactions(self, cols: Iterable[str] | None = None) -> DataFrame:
        df = _select(self.raw("feed_transactions"), cols, ["block_height", "tx_index"])
        return earliest_per_key(df, ["block_height", "tx_index"])

    def statuses(self, cols: Iterable[str] | None = None) -> DataFrame:
        df = _select(self.raw("feed_statuses"), cols, ["block_height", "status_index"])
        return earliest_per_key(df, ["block_height", "status_index"])

    def receipts(self, cols: Iterable[str] | None = None) -> DataFrame:
        keys = ["block_height", "status_index", "receipt_index"]
        df = _select(self.raw("feed_receipts"), cols, keys)
        return earliest_per_key(df, keys)

    def events(self, cols: Iterable[str] | None = None) -> DataFrame:
        keys = ["block_height", "event_index"]
        df = _select(self.raw("feed_events"), cols, keys)
        return earliest_per_key(df, keys)

    # ----------------------------------------------------------------- pairing
    def paired(
        self,
        cols: Iterable[str] | None = None,
        status_cols: Iterable[str] = ("tx_id", "status"),
    ) -> DataFrame:
        """Transactions joined to the status at the same block height and position.

        A transaction without a status, and a status without a transaction, are dropped; the
        transaction's id is the status ``tx_id``. The join is an equi-join on
        ``(block_height, position)`` over inputs already partitioned by block height.
        """
        txs = self.transactions(cols)
        sts = self.statuses([*status_cols]).withColumnRenamed("status_index", "tx_index")
        return txs.join(sts, ["block_height", "tx_index"], "inner")

    def paired_receipts(
        self,
        cols: Iterable[str] | None = None,
        tx_cols: Iterable[str] = (),
        status_cols: Iterable[str] = ("tx_id",),
    ) -> DataFrame:
        """Receipts of paired statuses, with ``tx_index`` and the status's ``tx_id``."""
        status_cols = list(status_cols)
        rec_cols = None if cols is None else [c for c in cols if c != "tx_id"]
        rec = self.receipts(rec_cols)
        if "tx_id" in rec.columns:
            rec = rec.drop("tx_id")
        pairs = self.paired(list(tx_cols) or ["block_height", "tx_index"], status_cols)
        rec = rec.withColumnRenamed("status_index", "tx_index")
        return rec.join(pairs, ["block_height", "tx_index"], "inner")

    def block_times(self) -> DataFrame:
        """height -> block_time (UTC timestamp), one row per distinct block."""
        from utxolake.functions.exprs import block_timestamp

        return self.blocks(["header"]).select(
            F.col("height").alias("block_height"), block_timestamp("header.time").alias("block_time")
        )


def materialize(feed: Feed, tables: Iterable[str] = ("feed_blocks", "feed_transactions", "feed_statuses",
                                                     "feed_receipts"), reliable: bool = True) -> "MaterializedFeed":
    """Read and deduplicate the given tables once and serve every later job from those distinct
    rows (used when one pass feeds several outputs).

    With ``reliable`` (the default) the rows are checkpointed to the shared checkpoint folder:
    the lineage is cut, a lost executor costs no recomputation from the feed, and the
    block-height partitioning is kept. Otherwise they are persisted on the executors.
    """
    return MaterializedFeed(feed, tables, reliable)


class MaterializedFeed(Feed):
    """A feed whose distinct tables are computed once and persisted (memory, spilling to disk)."""

    def __init__(self, feed: Feed, tables: Iterable[str], reliable: bool = True):
        super().__init__(feed.spark, feed.root, feed._frames)
        if reliable and feed.spark.sparkContext.getCheckpointDir() is None:
            from utxolake.session import shared_dir

            feed.spark.sparkContext.setCheckpointDir(f"{shared_dir(feed.spark)}/rdd-checkpoints")
        self._distinct: dict[str, DataFrame] = {}
        self._reliable = reliable
        accessors = {
            "feed_blocks": lambda: Feed.blocks(feed),
            "feed_transactions": lambda: Feed.transactions(feed),
            "feed_statuses": lambda: Feed.statuses(feed),
            "feed_receipts": lambda: Feed.receipts(feed),
            "feed_events": lambda: Feed.events(feed),
        }
        for name in tables:
            df = accessors[name]()
            self._distinct[name] = df.checkpoint(eager=True) if reliable else df.persist()
        if "chain_config" in self._frames or self.root is not None:
            self.__dict__["base_asset_id"] = feed.base_asset_id

    def _cut(self, name: str, cols, keys) -> DataFrame:
        df = self._distinct[name]
        if cols is None:
            return df
        return df.select(*dict.fromkeys([*keys, *cols]))

    def blocks(self, cols=None, with_source_file=False):
        if "feed_blocks" not in self._distinct or with_source_file:
            return super().blocks(cols, with_source_file)
        return self._cut("feed_blocks", None if cols is None else [*cols, "received_at", "deliveries"], ["height"])

    def transactions(self, cols=None):
        if "feed_transactions" not in self._distinct:
            return super().transactions(cols)
        return self._cut("feed_transactions", cols, ["block_height", "tx_index"])

    def statuses(self, cols=None):
        if "feed_statuses" not in self._distinct:
            return super().statuses(cols)
        return self._cut("feed_statuses", cols, ["block_height", "status_index"])

    def receipts(self, cols=None):
        if "feed_receipts" not in self._distinct:
            return super().receipts(cols)
        return self._cut("feed_receipts", cols, ["block_height", "status_index", "receipt_index"])

    def events(self, cols=None):
        if "feed_events" not in self._distinct:
            return super().events(cols)
        return self._cut("feed_events", cols, ["block_height", "event_index"])

    def release(self) -> None:
        """Free the distinct tables and remove the checkpoint files this feed wrote."""
        jvm = self.spark.sparkContext._jvm
        for df in self._distinct.values():
            df.unpersist()
            written = df._jdf.queryExecution().logical().rdd().getCheckpointFile() if self._reliable else None
            if written is not None and written.isDefined():
                path = jvm.org.apache.hadoop.fs.Path(written.get())
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
