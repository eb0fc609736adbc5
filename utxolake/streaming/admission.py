"""Admission of streamed blocks as an unbroken run of heights, and count-based height windows.

Arrivals are staged in a table partitioned by height window; admission is then a batch question
over the staged heights above the resume height (where is the first hole?), answered with the
bucketed predecessor scan of :func:`utxolake.operators.batching.height_gaps`. No event-time
watermark is used (it would drop the late block that fills a hole) and no single-key state
(it would serialize the stream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators.batching import DEFAULT_BATCH_SIZE, batch_of, first_missing_height
from utxolake.functions.feed_sql import with_feed
from utxolake.sources.feed import Feed, read_stream


def admitted_blocks(blocks: DataFrame, after_height: int) -> DataFrame:
    """Distinct heights a+1, a+2, ... up to (not including) the first absent height, each with
    its block id and earliest delivery time."""
    raw = blocks.where(F.col("height") > after_height)
    stop = first_missing_height(raw.select("height"), after_height)
    kept = raw.where(F.col("height") < stop)
    return kept.groupBy("height").agg(
        F.min_by("block_id", "received_at").alias("block_id"), F.min("received_at").alias("received_at"))


def stage_stream(
    spark: SparkSession, feed_root: str, table: str, staging: str, checkpoint: str,
    after_height: int, batch_size: int, height_col: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that appends the table's arrivals above ``after_height`` to ``staging``,
    partitioned by height window. The file sink and checkpoint make the append exactly-once."""
    s = read_stream(spark, feed_root, table, max_files_per_trigger).where(F.col(height_col) > after_height)
    s = s.withColumn("window", batch_of(height_col, after_height, batch_size))
    writer = (
        s.writeStream.format("parquet").option("path", staging).option("checkpointLocation", checkpoint)
        .partitionBy("window").outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def admit_contiguous_stream(
    spark: SparkSession, feed_root: str, work_dir: str, after_height: int = -1,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Follow feed_blocks as a stream to the end of what has landed, then return the admitted
    run of heights after ``after_height``."""
    staging = f"{work_dir}/staged/feed_blocks"
    q = stage_stream(spark, feed_root, "feed_blocks", staging, f"{work_dir}/checkpoints/feed_blocks",
                     after_height, batch_size, "height")
    q.awaitTermination()
    staged = _read_staged(spark, staging, "feed_blocks")
    return admitted_blocks(staged, after_height)


def _read_staged(spark: SparkSession, path: str, table: str) -> DataFrame:
    from utxolake.schemas import FEED_SCHEMAS

    schema = FEED_SCHEMAS[table] + ", window bigint"
    return spark.read.schema(schema).parquet(path)


def tumble_by_height(feed: Feed, batch_size: int = DEFAULT_BATCH_SIZE, after_height: int = -1) -> DataFrame:
    """Full count-based windows of admitted heights, with their paired transactions and the
    receipts of those transactions' statuses."""
    admitted = admitted_blocks(feed.raw("feed_blocks"), after_height).select("height")
    window = batch_of("height", after_height, batch_size)
    windows = admitted.groupBy(window.alias("window")).agg(F.count(F.lit(1)).alias("blocks")) \
        .where(F.col("blocks") == batch_size)
    heights = admitted.select(F.col("height").alias("block_height"), window.alias("window"))
    txs = feed.paired([]).join(heights, "block_height", "inner").groupBy("window").agg(
        F.count(F.lit(1)).alias("transactions"))
    recs = feed.paired_receipts([]).join(heights, "block_height", "inner").groupBy("window").agg(
        F.count(F.lit(1)).alias("receipts"))
    out = windows.join(txs, "window", "left").join(recs, "window", "left")
    return out.select(
        "window",
        (F.lit(after_height + 1) + F.col("window") * batch_size).alias("start_height"),
        (F.lit(after_height) + (F.col("window") + 1) * batch_size).alias("end_height"),
        F.col("blocks").cast("bigint").alias("blocks"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
    )


# --------------------------------------------------------------------------- reference SQL
# Full windows of 3600 admitted heights after resume height -1.
TUMBLE_BY_HEIGHT_SQL = with_feed("""
h AS (SELECT DISTINCT height FROM feed_blocks WHERE height > -1),
stop AS (SELECT CASE WHEN 0 NOT IN (SELECT height FROM h) THEN 0
                     ELSE (SELECT min(height + 1) FROM h WHERE height + 1 NOT IN (SELECT height FROM h)) END AS s),
admitted AS (SELECT height FROM h, stop WHERE height < stop.s),
win AS (SELECT CAST(floor(height / 3600) AS BIGINT) AS w, count(*) AS blocks FROM admitted GROUP BY 1
        HAVING count(*) = 3600),
tx AS (SELECT CAST(floor(block_height / 3600) AS BIGINT) AS w, count(*) AS n FROM paired
       WHERE block_height IN (SELECT height FROM admitted) GROUP BY 1),
rc AS (SELECT CAST(floor(block_height / 3600) AS BIGINT) AS w, count(*) AS n FROM paired_recs
       WHERE block_height IN (SELECT height FROM admitted) GROUP BY 1)
""") + """
SELECT win.w AS "window", win.w * 3600 AS start_height, win.w * 3600 + 3599 AS end_height, win.blocks,
       coalesce(tx.n, 0) AS transactions, coalesce(rc.n, 0) AS receipts
FROM win LEFT JOIN tx ON tx.w = win.w LEFT JOIN rc ON rc.w = win.w
"""
