"""Writing the lake tables as one height-ordered Avro file per table and height range.

All ranges of a table are written by one Spark job: rows are hash-partitioned on the range, so a
range's rows land in one task and one file, and sorted within the task into height order. The
part files are then moved to their object keys. A range whose table has no rows still gets a
schema-only file when asked for. Row counts come from the same rows with their columns pruned.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.operators.batching import object_key
from utxolake.operators.export import export_blocks, export_receipts, export_transactions
from utxolake.sources.feed import Feed
from utxolake.sources.lake import AVRO, _fs, avro_schema, list_files

_PART_FILE = re.compile(r"/range_start=(-?\d+)/range_end=(-?\d+)/[^/.][^/]*\.avro$")

# Lake table -> (height column, ordering columns carried through the write and then dropped).
TABLE_ORDER = {
    "blocks": ("height", []),
    "transactions": ("blockHeight", ["_tx_index"]),
    "receipts": ("blockHeight", ["_tx_index", "_receipt_index"]),
}


def lake_rows(feed: Feed) -> dict[str, DataFrame]:
    """The three lake tables' rows with their ordering columns."""
    return {
        "blocks": export_blocks(feed),
        "transactions": export_transactions(feed, keep_order=True),
        "receipts": export_receipts(feed, keep_order=True),
    }


def lake_schema(df: DataFrame, table: str):
    order = TABLE_ORDER[table][1]
    return df.drop(*order).schema


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file into place, replacing the file already at ``dst`` (a rewrite of its range)."""
    place_files(spark, [(src, dst)])


def place_files(spark: SparkSession, moves: list[tuple[str, str]], copies: list[tuple[str, str]] = ()) -> None:
    """Move and copy files (from, to) of one file system into place, replacing those already there.

    Folders are made, and classes and the file system looked up, once for all files: each of these costs
    several calls to the JVM, and a lake has many small files.
    """
    if not moves and not copies:
        return
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path, copy_file, rename_options = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.FileUtil.copy, jvm.org.apache.hadoop.fs.Options.Rename
    fs, first = _fs(spark, [*moves, *copies][0][1])
    for folder in {dst.rsplit("/", 1)[0] for _, dst in [*moves, *copies]}:
        fs.mkdirs(path(folder))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(first.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(rename_options, 1)
    overwrite[0] = rename_options.OVERWRITE

    def copy(pair: tuple[str, str]) -> None:
        src, dst = pair
        tmp = path(f"{dst}.{uuid.uuid4().hex}.tmp")
        copy_file(fs, path(src), fs, tmp, False, conf)
        context.rename(tmp, path(dst), overwrite)

    _in_parallel(lambda pair: context.rename(path(pair[0]), path(pair[1]), overwrite), moves)
    _in_parallel(copy, copies)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text object atomically: a temporary sibling, then a replacing move."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    _, tp = _fs(spark, tmp)
    out = fs.create(tp, True)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, tmp, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a lake file this run wrote and then replaced by smaller ranges."""
    _remove_own(spark, path)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_range_table(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    height_ranges: DataFrame,
    ranges: list[tuple[int, int]],
    lake_root: str,
    network: str = "mainnet",
    pad: bool = True,
    local: bool = False,
    write_empty: bool = False,
    order: list[str] | None = None,
) -> list[dict]:
    """Write one file per range for one table.

    ``rows`` carries the table's columns plus its ordering columns. ``height_ranges`` maps each
    height to its range (height, range_start, range_end), and ``order`` names other ordering columns than the usual; the join on height keeps the rows'
    block-height partitioning, and the only shuffle is the one that gathers a range into its
    file's task. ``ranges`` lists every range to report (and, with ``write_empty``, to write
    even without rows). Returns one manifest entry per written file.
    """
    height = TABLE_ORDER[table][0]
    order = TABLE_ORDER[table][1] if order is None else order
    schema = rows.drop(*order).schema
    hr = height_ranges.select(F.col("height").alias("_h"), "range_start", "range_end")
    ranged = rows.join(hr, F.col(height) == F.col("_h"), "inner").drop("_h")
    staging_root = f"{lake_root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    staging = f"{staging_root}/{table}"
    out = (
        ranged.repartition("range_start")
        .sortWithinPartitions("range_start", "range_end", height, *order)
        .drop(*order)
    )
    (
        out.write.format(AVRO)
        .option("avroSchema", avro_schema(schema, table))
        .option("compression", "deflate")
        .partitionBy("range_start", "range_end")
        .mode("overwrite")
        .save(staging)
    )
    counts = _range_counts(ranged)
    parts = _part_files(spark, staging)
    manifest, moves, copies = [], [], []
    empty_file = None
    for start, end in sorted(ranges):
        n = counts.get((start, end), 0)
        if n == 0 and not write_empty:
            continue
        key = object_key(table, int(start), int(end), network, pad, local)
        target = f"{lake_root.rstrip('/')}/{key}"
        if n == 0:
            if empty_file is None:
                empty_dir = f"{staging_root}/{table}_empty"
                (
                    spark.createDataFrame([], schema).coalesce(1).write.format(AVRO)
                    .option("avroSchema", avro_schema(schema, table)).option("compression", "deflate")
                    .mode("overwrite").save(empty_dir)
                )
                empty_file = _single_part(spark, empty_dir)
            copies.append((empty_file, target))
        else:
            found = parts.get((start, end), [])
            if len(found) != 1:
                raise RuntimeError(f"expected one part file for range {start}-{end}, found {len(found)}")
            moves.append((found[0], target))
        manifest.append({"table_name": table, "start_height": int(start), "end_height": int(end),
                         "row_count": int(n), "object_key": key})
    place_files(spark, moves, copies)
    _remove_own(spark, staging_root)
    return manifest


def _in_parallel(fn, items, threads: int = 32) -> None:
    """Run file-system metadata calls concurrently (object stores answer each in milliseconds)."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(fn, items))


def _part_files(spark: SparkSession, staging: str) -> dict[tuple[int, int], list[str]]:
    """Part files of a partitioned write, by (range_start, range_end), from one recursive listing."""
    out: dict[tuple[int, int], list[str]] = {}
    for path, _ in list_files(spark, staging):
        found = _PART_FILE.search(path)
        if found:
            out.setdefault((int(found[1]), int(found[2])), []).append(path)
    return out


def _range_counts(ranged: DataFrame) -> dict[tuple[int, int], int]:
    """Rows per range. Only the range columns are kept, so Catalyst prunes the export
    projection and reads just the key columns the joins need; one small row per range returns."""
    grouped = ranged.select("range_start", "range_end").groupBy("range_start", "range_end").count()
    return {(row["range_start"], row["range_end"]): row["count"] for row in grouped.collect()}


def ranges_of_heights(heights: DataFrame, parts: DataFrame, bucket_width: int = 1 << 12) -> DataFrame:
    """height -> the part (range_start, range_end) containing it, for disjoint parts.

    Parts are matched through an equi-join on a coarse height bucket plus the bounds, so no row
    is compared with every part.
    """
    b = parts.select(
        "range_start", "range_end",
        F.explode(F.sequence(F.floor(F.col("range_start") / bucket_width),
                             F.floor(F.col("range_end") / bucket_width))).alias("_bucket"),
    )
    x = heights.select("height", F.floor(F.col("height") / bucket_width).alias("_bucket"))
    joined = x.join(b, "_bucket", "inner").where(F.col("height").between(F.col("range_start"), F.col("range_end")))
    return joined.select("height", "range_start", "range_end")


def _single_part(spark: SparkSession, folder: str) -> str:
    fs, p = _fs(spark, folder)
    parts = [st.getPath().toString() for st in fs.listStatus(p)
             if st.isFile() and st.getPath().getName().endswith(".avro")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0]


def write_lake_ranges(
    feed: Feed,
    height_ranges: DataFrame,
    ranges: list[tuple[int, int]],
    lake_root: str,
    network: str = "mainnet",
    pad: bool = True,
    local: bool = False,
    write_empty: bool = False,
) -> list[dict]:
    """Write blocks, transactions and receipts files for every range (in that order)."""
    manifest = []
    rows = lake_rows(feed)
    hr = height_ranges.repartition("height")
    for table in ("blocks", "transactions", "receipts"):
        manifest += write_range_table(feed.spark, rows[table], table, hr, ranges, lake_root, network, pad,
                                      local, write_empty)
    return manifest


MANIFEST_SCHEMA = "table_name string, start_height bigint, end_height bigint, row_count bigint, object_key string"


def manifest_frame(spark: SparkSession, manifest: list[dict]) -> DataFrame:
    rows = [(m["table_name"], m["start_height"], m["end_height"], m["row_count"], m["object_key"]) for m in manifest]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
