"""Session helpers: the shared working folder the jobs write intermediate tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or stage intermediate tables write below it, so every executor sees
    the same files and a lost executor's work can be recomputed from them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/utxolake/{job}/{uuid.uuid4().hex}"
