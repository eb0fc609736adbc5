"""The exported lake: Avro files with fixed schemas, one per table and height range.

Files live at ``{root}/{prefix}/{network}/{table}/{start}-{end}.avro``. The reader picks files by
the height range in their names (zero-padded or not) from a directory listing, so a range query
opens only the files that overlap it, and resolves them against the table's fixed reader schema.
"""

from __future__ import annotations

import heapq
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
_RANGE_FILE = re.compile(r"^(\d+)-(\d+)\.avro$")


def avro_type(dt: DataType, name: str, nullable: bool):
    if isinstance(dt, StructType):
        t = {
            "type": "record",
            "name": name,
            "fields": [
                _avro_field(f.name, f.dataType, f.nullable, f"{name}_{f.name}") for f in dt.fields
            ],
        }
    elif isinstance(dt, ArrayType):
        t = {"type": "array", "items": avro_type(dt.elementType, f"{name}_item", dt.containsNull)}
    elif isinstance(dt, LongType):
        t = "long"
    elif isinstance(dt, IntegerType):
        t = "int"
    elif isinstance(dt, StringType):
        t = "string"
    elif isinstance(dt, BinaryType):
        t = "bytes"
    elif isinstance(dt, BooleanType):
        t = "boolean"
    elif isinstance(dt, DoubleType):
        t = "double"
    elif isinstance(dt, TimestampType):
        t = {"type": "long", "logicalType": "timestamp-micros"}
    else:
        raise TypeError(f"no Avro mapping for {dt.simpleString()}")
    return ["null", t] if nullable else t


def _avro_field(name: str, dt: DataType, nullable: bool, record_name: str) -> dict:
    field = {"name": name, "type": avro_type(dt, record_name, nullable)}
    if nullable:
        field["default"] = None
    return field


def avro_schema(struct: StructType, name: str, namespace: str = "utxolake") -> str:
    """Avro schema JSON of a Spark schema: named records and null-first unions for nullable
    fields, so every file of a table carries the same writer schema."""
    schema = avro_type(struct, name, False)
    schema["namespace"] = namespace
    return json.dumps(schema)


# --------------------------------------------------------------------------- file system
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, modification time) of the Avro files at any depth under ``folder``; contents are not read."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.avro").load(folder)
    return [tuple(r) for r in files.select("path", F.unix_millis("modificationTime")).collect()]


def list_range_files(spark: SparkSession, folder: str) -> list[tuple[int, int, str, int]]:
    """(start, end, path, modification time) of the range files directly under ``folder``."""
    fs, p = _fs(spark, folder)
    own, out = fs.makeQualified(p).toString(), []
    for path, written in list_files(spark, folder):
        parent, name = path.rsplit("/", 1)
        m = _RANGE_FILE.match(name)
        if m and parent == own:
            out.append((int(m.group(1)), int(m.group(2)), path, written))
    return out


def owned_heights(files: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str]]:
    """(start, end, path): every height of the ranges given to exactly one file that covers it.

    Ranges may overlap when heights were exported again in other batches, or under padded and
    unpadded names. The file written last has the newest rows and gets the height; among files of
    one time, the greater path does. The sweep works on the folder's listing, not on its rows.
    """
    begins = sorted(files)
    cuts = sorted({s for s, *_ in files} | {e + 1 for _, e, *_ in files})
    owned: list[tuple[int, int, str]] = []
    open_files: list[tuple[int, list[int], int, str]] = []
    at = 0
    for start, end in zip(cuts, cuts[1:]):
        while at < len(begins) and begins[at][0] <= start:
            _, last, path, written = begins[at]
            heapq.heappush(open_files, (-written, [-ord(c) for c in path], last, path))
            at += 1
        while open_files and open_files[0][2] < start:
            heapq.heappop(open_files)
        if open_files:
            path = open_files[0][3]
            if owned and owned[-1][2] == path and owned[-1][1] == start - 1:
                start = owned.pop()[0]
            owned.append((start, end - 1, path))
    return owned


def table_folder(root: str, table: str, network: str = "mainnet", prefix: str = "v1") -> str:
    return f"{root.rstrip('/')}/{prefix}/{network}/{table}"


def read_files(spark: SparkSession, files: list[str], schema: StructType, table: str) -> DataFrame:
    """Rows of the given files of a lake table, resolved against its fixed reader schema."""
    return spark.read.format(AVRO).schema(schema).option("avroSchema", avro_schema(schema, table)).load(files)


def read_lake_range(
    spark: SparkSession, root: str, table: str, schema: StructType, start: int | None, end: int | None,
    height_col: str, network: str = "mainnet", keep_order: bool = False,
) -> DataFrame:
    """Rows of a lake table with ``start <= height_col <= end`` (all heights for None), each height from one file.

    Only files that overlap the range are opened, and where several hold a height, the newest
    counts. With ``keep_order``, ``_split`` and ``_row`` order the rows of a height as its file does.
    """
    files = [f for f in list_range_files(spark, table_folder(root, table, network))
             if (end is None or f[0] <= end) and (start is None or f[1] >= start)]
    order = [F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_row")] if keep_order else []
    if not files:
        return spark.createDataFrame([], schema).select("*", *(F.lit(0).cast("bigint").alias(c) for c in ("_split", "_row") if keep_order))
    owned = owned_heights(files)
    df = read_files(spark, sorted({path for *_, path in owned}), schema, table)
    h = F.col(height_col)
    if start is not None:
        df = df.where(h >= start)
    if end is not None:
        df = df.where(h <= end)
    if len(owned) == len(files) and all((s, e) == (f[0], f[1]) for (s, e, _), f in zip(owned, sorted(files))):
        return df.select("*", *order)  # no overlaps
    segments = spark.createDataFrame([(p.rsplit("/", 1)[1], s, e) for s, e, p in owned], "_file string, _first bigint, _last bigint")
    df = df.select("*", F.col("_metadata.file_name").alias("_name"), *order)
    return df.join(segments, (F.col("_name") == F.col("_file")) & h.between(F.col("_first"), F.col("_last"))).drop("_name", "_file", "_first", "_last")
