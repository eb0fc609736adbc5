"""Height batching and height audits.

Batches are labels computed per row from the height (no ordering pass), so batching a table is a
projection. The size-based split of a batch works on one small row per block; windows and
groups never span more than one batch, which holds at most ``batch_size`` blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.operators.lookups import check_range
from utxolake.sources.feed import Feed

DEFAULT_BATCH_SIZE = 3600
DEFAULT_MAX_BYTES = 100 * 1024 * 1024
KEY_PREFIX = "v1"
NETWORKS = {"mainnet": "mainnet", "testnet": "testnet", "devnet": "devnet", "staging": "devnet", "local": "local"}


def object_key(table: str, start, end, network: str = "mainnet", pad: bool = True, local: bool = False):
    """Object key of a height range file: '{prefix}/{network}/{table}/{start}-{end}.avro'.

    Heights are zero-padded to 10 digits unless ``pad`` is false. In local mode every '/' and
    '-' becomes '_'. Works on Python values and on Spark columns alike.
    """
    net = NETWORKS.get(network, network)
    if isinstance(start, int) and isinstance(end, int):
        s, e = (f"{start:010d}", f"{end:010d}") if pad else (str(start), str(end))
        key = f"{KEY_PREFIX}/{net}/{table}/{s}-{e}.avro"
        return key.replace("/", "_").replace("-", "_") if local else key
    fmt = "%010d" if pad else "%d"
    sep, dash = ("_", "_") if local else ("/", "-")
    prefix = sep.join([KEY_PREFIX, net, table]) + sep
    return F.concat(F.lit(prefix), F.format_string(fmt, start), F.lit(dash), F.format_string(fmt, end), F.lit(".avro"))


def distinct_heights(feed: Feed) -> DataFrame:
    return feed.raw("feed_blocks").select("height").distinct()


# --------------------------------------------------------------------------- fixed-size batches
def batch_of(height, after_height: int, batch_size: int):
    return F.floor((F.col(height) - F.lit(after_height) - 1) / batch_size).cast("bigint")


def batch_manifest(feed: Feed, batch_size: int = DEFAULT_BATCH_SIZE, after_height: int = -1) -> DataFrame:
    """Fixed-size batches after a resume height: heights present, completeness and blocks key."""
    h = distinct_heights(feed).where(F.col("height") > after_height)
    batch = batch_of("height", after_height, batch_size)
    agg = h.groupBy(batch.alias("batch")).agg(
        F.min("height").alias("first_height"), F.max("height").alias("last_height"),
        F.count(F.lit(1)).alias("block_count"),
    )
    start = F.lit(after_height + 1) + F.col("batch") * batch_size
    end = F.lit(after_height) + (F.col("batch") + 1) * batch_size
    return agg.select(
        "batch", "first_height", "last_height", "block_count",
        (F.col("block_count") == batch_size).alias("full"),
        object_key("blocks", start, end).alias("blocks_key"),
    )


# --------------------------------------------------------------------------- balanced batches
def balanced_width(start: int, end: int, batch_size: int) -> int:
    """Width of the fewest equal batches covering start..end: n = ceil(total / size),
    width = ceil(total / n)."""
    check_range(start, end)
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    total = end - start + 1
    n = -(-total // batch_size)
    return -(-total // n)


def balanced_batch_columns(start: int, end: int, batch_size: int, height: str = "height") -> list:
    width = balanced_width(start, end, batch_size)
    k = F.floor((F.col(height) - F.lit(start)) / width).cast("bigint")
    batch_start = F.lit(start) + k * width
    batch_end = F.least(batch_start + F.lit(width - 1), F.lit(end))
    return [batch_start.alias("batch_start"), batch_end.alias("batch_end")]


def assign_balanced_batches(feed: Feed, start: int, end: int, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Label each distinct height in start..end with its balanced batch."""
    cols = balanced_batch_columns(start, end, batch_size)
    h = distinct_heights(feed.height_range(start, end))
    return h.select("height", *cols)


# --------------------------------------------------------------------------- size-based split
def block_sizes(feed: Feed) -> DataFrame:
    """height -> total bytes of raw payload, script, script data and witnesses of the block's
    paired transactions (null counts 0); blocks without transactions weigh 0."""
    paired = feed.paired(["raw_payload", "script", "script_data", "witnesses"], ["tx_id"])
    witness_bytes = F.aggregate(
        F.coalesce(F.col("witnesses"), F.array().cast("array<binary>")), F.lit(0).cast("bigint"),
        lambda acc, w: acc + F.coalesce(F.octet_length(w), F.lit(0)).cast("bigint"),
    )
    tx_bytes = (
        F.coalesce(F.octet_length("raw_payload"), F.lit(0)).cast("bigint")
        + F.coalesce(F.octet_length("script"), F.lit(0)).cast("bigint")
        + F.coalesce(F.octet_length("script_data"), F.lit(0)).cast("bigint")
        + witness_bytes
    )
    per_block = paired.groupBy(F.col("block_height").alias("height")).agg(F.sum(tx_bytes).alias("bytes"))
    return per_block


def split_parts(sized: DataFrame, max_bytes: int) -> DataFrame:
    """Parts of each batch: ``sized`` has height, bytes and a batch label ``batch_start``.

    Halving a batch by block count forms a binary tree over the block positions: node [lo, hi)
    splits at lo + (hi - lo) div 2. A part is a node that fits ``max_bytes`` (or holds one
    block) below ancestors that do not, so each block's part is the widest fitting node on its
    root-to-leaf path. The path of a block (at most log2(batch_size) + 1 nodes) is computed with
    a native array fold, node sizes with a grouped sum, and the parts with one more aggregate;
    no Python and no group larger than a batch.
    """
    ranked = sized.select(
        "batch_start", "height", "bytes",
        (F.row_number().over(Window.partitionBy("batch_start").orderBy("height")) - 1).alias("k"),
        F.count(F.lit(1)).over(Window.partitionBy("batch_start")).alias("n"),
    )
    depth = F.ceil(F.log2(F.col("n"))).cast("int") + 1
    start = F.struct(F.lit(0).cast("bigint").alias("lo"), F.col("n").cast("bigint").alias("hi"),
                     F.array().cast("array<struct<lo:bigint,hi:bigint>>").alias("path"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = lo + F.floor((hi - lo) / 2).cast("bigint")
        node = F.struct(lo.alias("lo"), hi.alias("hi"))
        path = F.when(hi - lo >= 1, F.concat(acc["path"], F.array(node))).otherwise(acc["path"])
        go_left = F.col("k") < mid
        single = hi - lo <= 1
        return F.struct(
            F.when(single | go_left, lo).otherwise(mid).alias("lo"),
            F.when(single, lo).when(go_left, mid).otherwise(hi).alias("hi"),
            path.alias("path"),
        )

    paths = ranked.select("batch_start", "height", "bytes",
                          F.explode(F.aggregate(F.sequence(F.lit(1), depth), start, step)["path"]).alias("node"))
    nodes = paths.select("batch_start", "height", "bytes", F.col("node.lo").alias("lo"), F.col("node.hi").alias("hi"))
    sums = nodes.groupBy("batch_start", "lo", "hi").agg(F.sum("bytes").alias("node_bytes"))
    fitting = nodes.join(sums, ["batch_start", "lo", "hi"]).where(
        (F.col("node_bytes") <= max_bytes) | (F.col("hi") - F.col("lo") == 1))
    chosen = fitting.groupBy("batch_start", "height", "bytes").agg(
        F.max_by(F.struct("lo", "hi"), F.col("hi") - F.col("lo")).alias("part"))
    return chosen.groupBy("batch_start", "part").agg(
        F.min("height").alias("start_height"), F.max("height").alias("end_height"),
        F.count(F.lit(1)).alias("blocks"), F.sum("bytes").cast("bigint").alias("bytes"),
    ).select("start_height", "end_height", "blocks", "bytes")


def split_batches_by_size(
    feed: Feed, start: int, end: int, batch_size: int = DEFAULT_BATCH_SIZE, max_bytes: int = DEFAULT_MAX_BYTES
) -> DataFrame:
    """Balanced batches over start..end, halved by block count until each part's transaction
    bytes fit ``max_bytes``; a single block is never split."""
    cols = balanced_batch_columns(start, end, batch_size)
    f = feed.height_range(start, end)
    heights = distinct_heights(f)
    sized = heights.join(block_sizes(f), "height", "left").select(
        "height", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), cols[0])
    return split_parts(sized, max_bytes)


# --------------------------------------------------------------------------- height audit
def height_gaps(heights: DataFrame, after_height: int, bucket_width: int = 1 << 16) -> DataFrame:
    """Maximal runs of missing heights between after_height + 1 and the highest present height.

    Each height's predecessor is found with a window partitioned by fixed-width height bucket
    (bounded partitions, never one global window); the first height of a bucket takes the
    highest height of the earlier buckets, computed from one row per bucket.
    """
    h = heights.where(F.col("height") > after_height).select("height").distinct()
    bucket = F.floor(F.col("height") / bucket_width).cast("bigint")
    h = h.withColumn("bucket", bucket)
    per_bucket = h.groupBy("bucket").agg(F.max("height").alias("bucket_max"))
    prev_max = per_bucket.select(
        "bucket",
        F.max("bucket_max").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
    )
    w = Window.partitionBy("bucket").orderBy("height")
    with_prev = h.withColumn("prev_in_bucket", F.lag("height").over(w)).join(prev_max, "bucket", "left")
    prev = F.coalesce("prev_in_bucket", "prior", F.lit(after_height))
    gaps = with_prev.where(F.col("height") - prev > 1).select(
        F.lit("gap").alias("kind"), (prev + 1).alias("first_height"), (F.col("height") - 1).alias("last_height"),
        (F.col("height") - prev - 1).alias("count"),
    )
    return gaps


def find_height_gaps(feed: Feed, after_height: int = -1) -> DataFrame:
    """Missing height runs after the resume height, and heights delivered more than once."""
    raw = feed.raw("feed_blocks").select("height").where(F.col("height") > after_height)
    repeats = raw.groupBy("height").count().where(F.col("count") > 1).select(
        F.lit("repeat").alias("kind"), F.col("height").alias("first_height"), F.col("height").alias("last_height"),
        F.col("count").cast("bigint").alias("count"))
    return height_gaps(raw, after_height).unionByName(repeats)


def first_missing_height(heights: DataFrame, after_height: int) -> int:
    """The lowest height above after_height that is absent (one past the unbroken run)."""
    gaps = height_gaps(heights, after_height)
    row = gaps.agg(F.min("first_height")).first()
    if row[0] is not None:
        return int(row[0])
    top = heights.where(F.col("height") > after_height).agg(F.max("height")).first()[0]
    return (after_height + 1) if top is None else int(top) + 1


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the standard jobs (batches of 3600 heights, resume height -1).
BATCH_MANIFEST_SQL = """
SELECT batch, min(height) AS first_height, max(height) AS last_height, count(*) AS block_count,
       count(*) = 3600 AS "full",
       'v1/mainnet/blocks/' || lpad(CAST(batch * 3600 AS VARCHAR), 10, '0') || '-'
         || lpad(CAST(batch * 3600 + 3599 AS VARCHAR), 10, '0') || '.avro' AS blocks_key
FROM (SELECT DISTINCT height, CAST(floor(height / 3600) AS BIGINT) AS batch FROM feed_blocks WHERE height > -1)
GROUP BY batch
"""

ASSIGN_BALANCED_BATCHES_SQL = """
WITH b AS (SELECT min(height) AS lo, max(height) AS hi FROM feed_blocks),
n AS (SELECT lo, hi, (hi - lo + 1 + 3599) // 3600 AS k FROM b),
w AS (SELECT lo, hi, (hi - lo + 1 + k - 1) // k AS width FROM n)
SELECT DISTINCT h.height,
       CAST(lo + ((h.height - lo) // width) * width AS BIGINT) AS batch_start,
       CAST(least(lo + ((h.height - lo) // width) * width + width - 1, hi) AS BIGINT) AS batch_end
FROM feed_blocks h, w WHERE h.height BETWEEN lo AND hi
"""

FIND_HEIGHT_GAPS_SQL = """
WITH h AS (SELECT DISTINCT height FROM feed_blocks WHERE height > -1),
p AS (SELECT height, coalesce(lag(height) OVER (ORDER BY height), -1) AS prev FROM h)
SELECT 'gap' AS kind, prev + 1 AS first_height, height - 1 AS last_height, height - prev - 1 AS count
FROM p WHERE height - prev > 1
UNION ALL
SELECT 'repeat', height, height, count(*) FROM feed_blocks WHERE height > -1 GROUP BY height HAVING count(*) > 1
"""
