"""Connected components of a graph of any size, in rounds of grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.sources.staging import stage


def _smaller_ends(edges: DataFrame) -> DataFrame:
    """Each edge once, as ``high, low``; loops and edges without an end go."""
    return edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"), (F.col("high") != F.col("low")).alias("real")).where("real").select("high", "low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``edges`` (high, low) reaches.

    Every round hangs the larger neighbours of each node on its smallest neighbour, and then the smaller ones
    (large-star and small-star), until only stars are left: about log n rounds. Minima are combined before each
    shuffle, and each round's edges are written to the shared folder.
    """
    edges, state = stage(_smaller_ends(edges), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        ends = edges.union(edges.select("low", "high")).groupBy("high").agg(F.min("low").alias("least"))
        ends = ends.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        large = _smaller_ends(edges.join(ends, edges["low"] == ends["node"]).select("high", F.col("least").alias("low")))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select("e.*")
        edges = stage(_smaller_ends(small), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
