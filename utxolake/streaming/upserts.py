"""Keeping the relational model current from the feed streams.

Every feed table is read as a stream and appended, exactly once, to a staging area partitioned by
height bucket (``hb = block_height div HEIGHT_BUCKET``). A refresh stream over the union of the
arrivals' heights then, per micro-batch:

1. rebuilds the height-scoped tables (blocks, transactions and children, inputs, outputs,
   receipts, messages, predicate uses, UTXO events) for the touched height buckets only, from
   the staged rows of those buckets, and replaces those partitions;
2. upserts the UTXO events and predicate uses into tables partitioned by a hash bucket of their
   key (``utxo_id``, ``predicate_address``), replacing every row of the touched heights;
3. re-folds the UTXO state and the predicates dimension for the touched key buckets only.

Because each step recomputes whole partitions from staged data, a repeated delivery, a replayed
micro-batch after a restart, or a spend that arrives before its creation all converge to the
same tables a batch load would build. No partition is read and overwritten in one plan without
first cutting its lineage with ``checkpoint()``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators import relational as rl
from utxolake.operators import utxo as ux
from utxolake.plans.model import TABLE_KEYS, unique_on_key
from utxolake.schemas import FEED_SCHEMAS
from utxolake.sources.feed import Feed, read_stream, read_table
from utxolake.sources.lake import _fs

HEIGHT_BUCKET = 1000
KEY_BUCKETS = 64

STREAMED = {
    "feed_blocks": "height",
    "feed_transactions": "block_height",
    "feed_statuses": "block_height",
    "feed_receipts": "block_height",
    "feed_events": "block_height",
}
HEIGHT_TABLES = [name for name in TABLE_KEYS if name not in ("utxos", "predicates")]


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    from utxolake.session import shared_dir

    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class ModelStream:
    """Streaming maintenance of relational tables under ``out_root``."""

    def __init__(self, spark: SparkSession, feed_root: str, out_root: str, tables: list[str],
                 sources: list[str], trigger: dict | None = None, key_buckets: int = KEY_BUCKETS):
        self.spark = spark
        self.feed_root = feed_root
        self.root = out_root.rstrip("/")
        self.tables = tables
        self.sources = sources
        self.trigger = trigger or {"availableNow": True}
        if "availableNow" not in self.trigger:
            raise ValueError("the upserts run to the end of the landed feed; start them again to follow the feed")
        self.key_buckets = key_buckets
        _ensure_checkpoint_dir(spark)

    # ----------------------------------------------------------------- staging
    def _stage(self) -> list:
        queries = []
        for table in self.sources:
            col = STREAMED[table]
            s = read_stream(self.spark, self.feed_root, table).withColumn(
                "hb", F.floor(F.col(col) / HEIGHT_BUCKET).cast("bigint"))
            q = (
                s.writeStream.format("parquet").option("path", f"{self.root}/_staged/{table}")
                .option("checkpointLocation", f"{self.root}/_checkpoints/stage_{table}")
                .partitionBy("hb").trigger(**self.trigger).start()
            )
            queries.append(q)
        return queries

    def staged(self, table: str, buckets: list[int]) -> DataFrame:
        path = f"{self.root}/_staged/{table}"
        schema = FEED_SCHEMAS[table] + ", hb bigint"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("hb").isin(buckets)).drop("hb")

    def staged_feed(self, buckets: list[int]) -> Feed:
        frames = {t: self.staged(t, buckets) for t in STREAMED}
        for t in STREAMED:
            if t not in self.sources:
                frames[t] = self.spark.createDataFrame([], FEED_SCHEMAS[t])
        frames["chain_config"] = read_table(self.spark, self.feed_root, "chain_config")
        return Feed.from_frames(self.spark, **frames)

    # ----------------------------------------------------------------- refresh
    def _heights_stream(self) -> DataFrame:
        """Height buckets of the staged rows: what has not been staged is not marked as handled."""
        parts = [
            self.spark.readStream.schema(FEED_SCHEMAS[t] + ", hb bigint").parquet(f"{self.root}/_staged/{t}").select("hb")
            for t in self.sources
        ]
        return reduce(DataFrame.unionByName, parts)

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        buckets = [r["hb"] for r in batch.distinct().collect()]
        if buckets:
            self.refresh_buckets(sorted(buckets))

    def refresh_buckets(self, buckets: list[int]) -> None:
        feed = self.staged_feed(buckets)
        hb = F.floor(F.col("block_height") / HEIGHT_BUCKET).cast("bigint")
        for name in [t for t in self.tables if t in HEIGHT_TABLES]:
            build = rl.RELATIONAL_TABLES[name]
            rows = unique_on_key(build(feed), TABLE_KEYS[name]).withColumn("hb", hb)
            self._replace_partitions(rows, name, "hb")
        if "utxos" in self.tables:
            events = ux.utxo_event_rows(feed).withColumn("hb", hb)
            touched = self._upsert_by_key(events, "utxo_events_by_key", "utxo_id",
                                          ["tx_id", "status", "position"], buckets)
            folded = ux.partial_state(self._key_rows("utxo_events_by_key", touched))
            state = folded.withColumn("kb", self._key_bucket("utxo_id")).select(*ux.state_columns(), "kb")
            self._replace_partitions(state, "utxos", "kb")
        if "predicates" in self.tables:
            uses = rl.predicate_use_rows(feed).join(feed.block_times(), "block_height", "left").withColumn("hb", hb)
            touched = self._upsert_by_key(uses, "predicate_uses_by_key", "predicate_address",
                                          ["tx_id", "input_index"], buckets)
            preds = _predicates_from_uses(self._key_rows("predicate_uses_by_key", touched))
            self._replace_partitions(preds, "predicates", "kb")

    def _key_bucket(self, col: str):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.key_buckets)).cast("int")

    def _upsert_by_key(self, new_rows: DataFrame, table: str, key_col: str, key: list[str],
                       height_buckets: list[int]) -> list[int]:
        """Replace, within the key buckets the new rows touch, every row of the refreshed height
        buckets by the new rows. Returns the touched key buckets."""
        new_rows = new_rows.withColumn("kb", self._key_bucket(key_col))
        touched = [r["kb"] for r in new_rows.select("kb").distinct().collect()]
        path = f"{self.root}/_keyed/{table}"
        if _exists(self.spark, path) and touched:
            old = self.spark.read.parquet(path).where(F.col("kb").isin(touched) & ~F.col("hb").isin(height_buckets))
            merged = old.unionByName(new_rows.select(*old.columns))
        else:
            merged = new_rows
        merged = merged.dropDuplicates(key).checkpoint(eager=True)
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("kb").parquet(path)
        )
        return touched

    def _key_rows(self, table: str, buckets: list[int]) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_keyed/{table}").where(F.col("kb").isin(buckets))

    def _replace_partitions(self, rows: DataFrame, table: str, part_col: str) -> None:
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(part_col).parquet(f"{self.root}/{table}")
        )

    # ----------------------------------------------------------------- run
    def run(self) -> DataFrame:
        for q in self._stage():
            q.awaitTermination()
        q = (
            self._heights_stream().writeStream.foreachBatch(self.refresh)
            .option("checkpointLocation", f"{self.root}/_checkpoints/refresh")
            .trigger(**self.trigger).start()
        )
        q.awaitTermination()
        return self.counts()

    def table(self, name: str) -> DataFrame:
        part = "kb" if name in ("utxos", "predicates") else "hb"
        return self.spark.read.parquet(f"{self.root}/{name}").drop(part)

    def counts(self) -> DataFrame:
        from pyspark.errors import AnalysisException

        rows = []
        for name in self.tables:
            try:
                n = self.table(name).count()
            except AnalysisException:
                n = 0  # the table has received no rows yet, so it has no data files
            rows.append((name, n))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def _predicates_from_uses(uses: DataFrame) -> DataFrame:
    from utxolake.functions.exprs import hex_text

    order = F.struct("block_height", "tx_index", "input_index")
    first = uses.groupBy("predicate_address", "kb").agg(
        F.min_by(F.struct("bytecode", "blob_id", "block_height", "tx_id", "block_time"), order).alias("f"),
        F.count(F.lit(1)).alias("uses"),
    )
    return first.select(
        hex_text("predicate_address").alias("predicate_address"), hex_text("f.bytecode").alias("bytecode"),
        hex_text("f.blob_id").alias("blob_id"), F.col("f.block_height").alias("first_block_height"),
        hex_text("f.tx_id").alias("first_tx_id"), F.col("f.block_time").alias("block_time"), "uses", "kb",
    )


def stream_upsert_relational(spark: SparkSession, feed_root: str, out_root: str, trigger: dict | None = None) -> DataFrame:
    """Maintain all seventeen relational tables from the five feed streams; returns row counts."""
    return ModelStream(spark, feed_root, out_root, list(TABLE_KEYS), list(STREAMED), trigger).run()
