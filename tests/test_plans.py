"""Plan shape: projections run without Python, read each feed table through one shuffle, and
range filters reach the Parquet scan."""

import os
import re

import pytest

from utxolake.operators import analytics, export, normalize, relational, utxo
from utxolake.sources.feed import Feed


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return Feed(spark, os.path.join(data_dir, "sf0.001"))


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.adaptive.enabled", aqe)


@pytest.mark.parametrize("build,tables", [
    (normalize.normalize_receipts, 3), (normalize.normalize_inputs, 2), (normalize.normalize_transactions, 2),
    (export.export_receipts, 4), (relational.inputs_table, 3), (relational.receipts_table, 4),
])
def test_one_shuffle_per_table_and_no_python(feed, build, tables):
    plan = executed(build(feed))
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == tables, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_utxo_fold_reads_transactions_once(feed):
    plan = executed(utxo.utxo_state(feed))
    assert plan.count("FileScan parquet") == 2
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == 3


def test_height_range_reaches_scan(feed):
    plan = executed(analytics.receipt_kind_summary(feed, 3, 7))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("block_height#" in s or "height#" in s for s in scans)
    assert all("<= 7" in s for s in scans), scans
