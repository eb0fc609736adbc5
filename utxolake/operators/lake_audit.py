"""Auditing the listing of a lake folder: which heights its files miss, hold twice or misplace."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.operators.batching import DEFAULT_BATCH_SIZE
from utxolake.operators.running import with_running_total

TABLES = ("blocks", "transactions", "receipts")
MARKER_NAME = "metadata/latest_block_height.txt"
#: Heights whose file bounds are summed in one task.
STRETCH = 1 << 24


def _runs(changes: DataFrame) -> DataFrame:
    """table_name, problem, start_height, end_height of each longest run of heights in a bad state.

    ``changes`` has the heights at which the number of covering files changes. Where the state turns bad
    a run starts, where it turns good the run before it ends; the k-th start belongs to the k-th end.
    """
    keys = ["table_name", "problem"]
    counted = with_running_total(changes.groupBy(*keys, "height").agg(F.sum("change").alias("change")), keys, "height", "change", "files", width=STRETCH)
    bad = lambda files: F.when(F.col("problem") == "missing", files == -1).otherwise(files >= 2)
    turns = counted.select(*keys, "height", bad(F.col("files")).alias("starts"), bad(F.col("files") - F.col("change")).alias("ends")).where("starts <> ends")
    ranked = with_running_total(turns.withColumn("one", F.lit(1)), [*keys, "starts"], "height", "one", "run", width=STRETCH)
    starts = ranked.where("starts").select(*keys, "run", F.col("height").alias("start_height"))
    return starts.join(ranked.where("ends").select(*keys, "run", (F.col("height") - 1).alias("end_height")), [*keys, "run"]).drop("run")


def lake_manifest_audit(listing: DataFrame, folder: str = "v1/mainnet", after_height: int = 0, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Problems of the range files of a lake folder, from its listing (entry, object_key, content).

    ``missing`` heights up to the marker are in no file, ``overlap`` heights in several. A ``misfit``
    range is not one of the batches counted from ``after_height``, and an ``unmarked`` one ends
    above the marker. Of entries with one key the last counts. A sound lake gives no rows.
    """
    spark = listing.sparkSession
    objects = listing.where(F.col("object_key").startswith(f"{folder}/")).groupBy("object_key").agg(F.max_by("content", "entry").alias("content"))
    marker = objects.where(F.col("object_key") == f"{folder}/{MARKER_NAME}").select(F.trim(F.regexp_replace("content", r"\s", "")).try_cast("bigint")).first()
    last = after_height if marker is None or marker[0] is None else marker[0]

    name = rf"^{re.escape(folder)}/({'|'.join(TABLES)})/([0-9]+)-([0-9]+)\.avro\z"
    part = lambda k: F.regexp_extract("object_key", name, k)
    files = objects.select(part(1).alias("table_name"), part(2).try_cast("bigint").alias("start_height"), part(3).try_cast("bigint").alias("end_height"))
    files = files.where("table_name <> '' and start_height <= end_height")

    # Heights outside those that the lake should hold count as covered by a file that is always there.
    outside = spark.createDataFrame([(t, h, c) for t in TABLES for h, c in ((after_height + 1, -1), (last + 1, 1))], "table_name string, height bigint, change int")
    ends = files.select("table_name", F.explode(F.array(F.struct(F.col("start_height").alias("height"), F.lit(1).alias("change")),
                                                        F.struct((F.col("end_height") + 1).alias("height"), F.lit(-1).alias("change")))).alias("e")).select("table_name", "e.*")
    covered = _runs(ends.union(outside).withColumn("problem", F.lit("missing")).union(ends.withColumn("problem", F.lit("overlap"))))

    first = after_height + 1
    misfit = (F.col("start_height") < first) | ((F.col("start_height") - first) % batch_size != 0) | (F.col("end_height") - F.col("start_height") + 1 != batch_size)
    ranges = files.distinct()
    columns = ["table_name", "problem", "start_height", "end_height"]
    return covered.select(*columns).union(ranges.where(misfit).withColumn("problem", F.lit("misfit")).select(*columns)).union(
        ranges.where(F.col("end_height") > last).withColumn("problem", F.lit("unmarked")).select(*columns))
