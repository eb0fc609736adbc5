"""Mixes sources to target weights by repeating documents a Poisson-distributed number of times.

Each source gets a mean repetition rate: its target share of all characters over its present share.
A document's count comes from its own hash, read as a uniform number and put through the inverse of
the Poisson distribution with that mean. No source is gathered anywhere, reruns give the same rows,
and a shuffle on a hash of document and copy spreads all copies over the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.sources.staging import stage

#: A higher rate is drawn as the sum of several counts with equal means of at most this.
DRAWN_RATE = 32


def tempered_weights(documents: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``source, weight``: each source's share of characters to the power ``exponent``, which lifts small sources."""
    return documents.groupBy("source").agg((F.coalesce(F.sum(F.length("text")), F.lit(0)) ** exponent).alias("weight"))


def repetition_rates(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, rate`` so that sources take up their weights while the number of characters stays about the same.

    ``weights`` has one row for each source; a source without a weight gets rate 0, one without text rate 1.
    """
    sizes = documents.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size"))
    weighted = stage(sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "size", F.greatest(F.coalesce("w.weight", F.lit(0.0)), F.lit(0.0)).alias("weight")), "source_sizes")
    size, weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    if not size or not weight:
        return weighted.select("source", F.lit(1.0).alias("rate"))
    rate = F.col("weight") / weight * size / F.col("size")
    return weighted.select("source", F.when(F.col("size") == 0, 1.0).otherwise(rate).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... of a Poisson distribution, until nothing is left of it."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), F.ceil(mean * 3 + 30).cast("int")), first, add, lambda state: state["upto"])


def mix(documents: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``documents``, each as often as drawn, in random order; ``copy`` counts its copies from 0.

    Rows that are equal in ``doc_id`` and ``text`` get the same count. A null source is a source of its own.
    A column named ``copy`` is replaced.
    """
    rates = repetition_rates(documents, weights).withColumn("draws", F.greatest(F.ceil(F.col("rate") / DRAWN_RATE), F.lit(1)).cast("int"))
    rates = stage(rates.select(F.col("source").alias("of"), "draws", _cumulative(F.col("rate") / F.col("draws")).alias("upto")), "rates")
    row = F.struct(*[c for c in documents.columns if c != "copy"]).alias("row")
    rows = documents.select(row, F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash"))

    def drawn(k: Column) -> Column:
        own = F.when(k == 0, F.col("hash")).otherwise(F.xxhash64("hash", k))
        return F.size(F.filter("upto", lambda p: p <= F.shiftrightunsigned(own, 11) * F.lit(2.0**-53)))

    count = F.aggregate(F.sequence(F.lit(0), F.col("draws") - 1), F.lit(0), lambda total, k: total + drawn(k))
    counted = rows.join(rates, F.col("row.source").eqNullSafe(F.col("of"))).select("row", count.alias("count"))
    copies = counted.where("count > 0").select("row", F.posexplode(F.expr("array_repeat(true, count)")).alias("copy", "place"))
    place = F.xxhash64("row.doc_id", "copy", F.lit(seed + 1), "row.text")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", "copy")
