"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from utxolake.session import run_dir

#: Folders written by the innermost running function that ``frees_tables`` wraps.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


#: Removes a query's shuffle files when it ends, not when the driver collects its garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and returns the table read back.

    Later steps start from these files, so they neither recompute ``df`` nor depend on blocks that
    a lost executor held. What was shuffled to make the table is not needed any more and frees its disk.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    if _written.get() is not None:
        _written.get().append(path)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def frees_tables(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stages what ``step`` returns and then removes the tables that it staged on the way."""

    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        folders: list[str] = []
        outside = _written.set(folders)
        try:
            result = step(*args, **kwargs)
        finally:
            _written.reset(outside)
        result, spark = stage(result, step.__name__), result.sparkSession
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return run
