"""Value conversions run as table jobs: time offsets and delays, UTXO keys, display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.functions import vocab
from utxolake.functions.exprs import (
    MAX_UNIX_SECONDS,
    MIN_UNIX_SECONDS,
    block_timestamp,
    block_unix_time,
    hex_text,
    script_result_label,
    utxo_struct_key,
)
from utxolake.sources.feed import Feed

UNIT_SECONDS = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}


def add_time_offsets(feed: Feed, n: int = 1, unit: str = "hours") -> DataFrame:
    """Block time shifted by ``n`` units (null outside years 0001-9999) and the signed delay
    from block time to the earliest delivery, in whole seconds and in milliseconds."""
    if unit not in UNIT_SECONDS:
        raise ValueError(f"unit must be one of {sorted(UNIT_SECONDS)}")
    b = feed.blocks(["header"])
    secs = block_unix_time("header.time")
    shifted = F.try_add(secs, F.try_multiply(F.lit(n).cast("bigint"), F.lit(UNIT_SECONDS[unit]).cast("bigint")))
    in_range = shifted.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS)
    return b.select(
        "height",
        block_timestamp("header.time").alias("block_time"),
        F.when(in_range, F.timestamp_seconds(shifted)).alias("shifted_time"),
        (F.floor(F.unix_micros("received_at") / 1_000_000).cast("bigint") - secs).alias("delay_secs"),
        (F.floor(F.unix_micros("received_at") / 1000).cast("bigint") - secs * 1000).alias("delay_ms"),
    )


def add_utxo_keys(feed: Feed) -> DataFrame:
    """The 34-byte UTXO key and its text of every coin and contract input, parsed back."""
    from utxolake.operators.normalize import exploded_inputs

    x = exploded_inputs(feed).where(F.col("i.kind").isin(["Contract", *vocab.COIN_INPUTS]))
    key = utxo_struct_key("i.utxo_id")
    text = hex_text(key)
    return x.select("tx_id", "input_index", key.alias("utxo_key"), text.alias("utxo_text")).select(
        "tx_id", "input_index", "utxo_key", "utxo_text",
        F.unhex(F.substring("utxo_text", 3, 64)).alias("parsed_tx_id"),
        F.conv(F.substring("utxo_text", 67, 4), 16, 10).cast("int").alias("parsed_index"),
    )


def panic_label(reason, instruction):
    return F.format_string('{"reason":%d,"instruction":%d}', reason, instruction)


def panic_name(reason):
    names = F.array(*[F.lit(n) for n in vocab.PANIC_REASONS])
    return F.when((reason >= 0) & (reason < len(vocab.PANIC_REASONS)), F.get(names, reason))


def label_outcomes(feed: Feed) -> DataFrame:
    """Display labels of script results, panic receipts and upgrade purposes."""
    rec = feed.paired_receipts(["receipt_type", "result", "reason", "instruction"])
    scripts = rec.where(F.col("receipt_type") == "ScriptResult").select(
        F.lit("script_result").alias("source"), "tx_id", F.col("receipt_index").alias("position"),
        script_result_label("result").alias("label"), F.lit(None).cast("string").alias("name"))
    panics = rec.where(F.col("receipt_type") == "Panic").select(
        F.lit("panic").alias("source"), "tx_id", F.col("receipt_index").alias("position"),
        panic_label(F.col("reason"), F.col("instruction")).alias("label"), panic_name(F.col("reason")).alias("name"))
    up = F.col("upgrade_purpose")
    upgrades = feed.paired(["kind", "upgrade_purpose"]).where(F.col("kind") == "Upgrade").select(
        F.lit("upgrade").alias("source"), "tx_id", F.lit(None).cast("int").alias("position"),
        F.when(up["kind"] == "ConsensusParameters", hex_text(up["checksum"]))
        .when(up["kind"] == "StateTransition", hex_text(up["root"])).alias("label"),
        F.lit(None).cast("string").alias("name"))
    return scripts.unionByName(panics).unionByName(upgrades)


def block_times_unix(feed: Feed) -> DataFrame:
    return feed.blocks(["header"]).select("height", block_unix_time("header.time").alias("time"))
