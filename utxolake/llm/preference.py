"""Formats preference pairs for training: a shared prompt and two completions with loss masks.

Built from array and string functions only, so a pair never leaves Spark's own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<turn: bigint, role: string, text: string>>"


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, repeated rows once; ties go by role and text."""
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), "role", "text").alias("t"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_set("t")).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many first turns are equal in role and text."""
    same = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def rendered(turns: Column) -> Column:
    """Each turn as ``<|role|>``, its text and ``<|end|>``; a null role is ``unknown``, a null text empty."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def trained_spans(turns: Column, role: str = "assistant") -> Column:
    """``start, end`` in characters of the rendered turns, of what the model is to learn: texts of ``role`` with their end mark."""
    empty = F.lit(None).cast("array<struct<start: int, end: int>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast("array<struct<start: int, end: int>>")).alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(_head(t))
        end = begin + F.length(_body(t))
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Replaces ``chosen`` and ``rejected`` (arrays of turns) by a prompt and two masked completions.

    The longest run of first turns that both have is rendered once, as ``prompt``. What follows it becomes
    ``chosen`` and ``rejected``; ``chosen_spans`` and ``rejected_spans`` tell which characters count for the
    loss, and all others are masked. ``prompt_turns`` is the number of shared turns. A null conversation is an
    empty one; equal conversations give empty completions. Other columns stay, those of these names are replaced.
    """
    side = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    out = pairs.withColumns({"chosen": side("chosen"), "rejected": side("rejected")})
    out = out.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    out = out.withColumn("prompt", rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))))
    out = out.withColumns({"chosen": rest("chosen"), "rejected": rest("rejected")})
    out = out.withColumns({f"{c}_spans": trained_spans(F.col(c)) for c in ("chosen", "rejected")})
    return out.withColumns({c: rendered(F.col(c)) for c in ("chosen", "rejected")})
