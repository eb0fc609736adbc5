"""Rewriting a lake of small or overlapping range files into full-size batches.

Each height is taken from exactly one old file, so rows are neither lost nor doubled however many
files hold them, and rows of one height keep the order that file has them in. The new files go to
a folder of their own. The old lake is only read: a stop midway leaves it whole, readers switch
over once the new one is complete, and its files can be removed after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators.batching import DEFAULT_BATCH_SIZE, batch_of
from utxolake.plans.backfill import lake_schemas
from utxolake.plans.lake_export import TABLE_ORDER, manifest_frame, write_range_table
from utxolake.sources.lake import read_lake_range


def compact_lake(spark: SparkSession, lake_root: str, out_root: str, batch_size: int = DEFAULT_BATCH_SIZE,
                 after_height: int = -1, network: str = "mainnet") -> DataFrame:
    """Write the rows of the lake in ``lake_root`` to ``out_root``, in batches of ``batch_size`` heights.

    Batches are those of a direct export: one file per table for each batch with a block, empty
    ones included. Returns one row per new file.
    """
    if lake_root.rstrip("/") == out_root.rstrip("/"):
        raise ValueError("the compacted lake needs a folder of its own")
    first = after_height + 1
    schemas = lake_schemas(spark)
    heights = read_lake_range(spark, lake_root, "blocks", schemas["blocks"], first, None, "height", network).select("height").distinct()
    batch = batch_of("height", after_height, batch_size)
    height_ranges = heights.select("height", (F.lit(first) + batch * batch_size).alias("range_start"),
                                   (F.lit(after_height) + (batch + 1) * batch_size).alias("range_end"))
    ranges = [tuple(r) for r in height_ranges.select("range_start", "range_end").distinct().collect()]
    manifest = []
    for table, (height, _) in TABLE_ORDER.items():
        rows = read_lake_range(spark, lake_root, table, schemas[table], first, None, height, network, keep_order=True)
        manifest += write_range_table(spark, rows, table, height_ranges, ranges, out_root, network,
                                      write_empty=True, order=["_split", "_row"])
    return manifest_frame(spark, manifest)
