"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 1 << 12


def with_running_total(rows: DataFrame, keys: list[str], position: str, value: str, name: str,
                       then: tuple[str, ...] = (), width: int = WIDTH) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over this and all earlier rows of the same ``keys``.

    Rows are ordered by the whole number ``position`` (a block height, say) and ``then``. They are summed in
    stretches of ``width`` positions, each in its own task, and the totals of earlier stretches are added: a
    key with most of the rows never gathers in one place. Keys are never null.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(position) / width)).repartition(*keys, "_stretch")
    place = Window.partitionBy(*keys, "_stretch").orderBy(position, *then).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_stretch").agg(F.sum(value).alias("_total"))
    before = totals.select(*keys, "_stretch", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    summed = rows.withColumn("_within", F.sum(value).over(place)).join(before, [*keys, "_stretch"])
    return summed.withColumn(name, F.col("_within") + F.col("_before")).drop("_stretch", "_within", "_before")
