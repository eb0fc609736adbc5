"""Column expressions shared by the jobs.

Everything here is a native Catalyst expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds = TAI64 label - (2^62 + 10).
TAI64_UNIX_OFFSET = 4611686018427387914
TWO_63 = 2**63
TWO_64 = 2**64
TWO_32 = 2**32
# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the representable years.
MIN_UNIX_SECONDS = -62135596800
MAX_UNIX_SECONDS = 253402300799


def empty_bytes() -> Column:
    return F.lit(bytearray())


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_text(c: str | Column) -> Column:
    """Binary as '0x' + lower-case hex; null stays null."""
    return F.concat(F.lit("0x"), F.lower(F.hex(col(c))))


def wrap_u64(c: str | Column) -> Column:
    """u64 held as decimal(20,0) -> bigint with two's-complement wrapping (v >= 2^63 -> v - 2^64)."""
    c = col(c)
    return F.when(
        c >= F.lit(Decimal(TWO_63)), (c - F.lit(Decimal(TWO_64))).cast("bigint")
    ).otherwise(c.cast("bigint"))


def wrap_u32_to_int(c: str | Column) -> Column:
    """u32 held as bigint -> int with wrapping (v >= 2^31 -> v - 2^32)."""
    c = col(c)
    return F.when(c >= F.lit(2**31), (c - F.lit(TWO_32)).cast("int")).otherwise(c.cast("int"))


def block_unix_time(header_time: str | Column = "header.time") -> Column:
    """TAI64 label of a block header -> Unix seconds."""
    return col(header_time) - F.lit(TAI64_UNIX_OFFSET)


def block_timestamp(header_time: str | Column = "header.time") -> Column:
    """TAI64 label of a block header -> UTC timestamp; null outside years 0001-9999."""
    return seconds_to_timestamp(block_unix_time(header_time))


def utc_day(seconds: Column) -> Column:
    """The UTC date of Unix seconds, in any session time zone; null outside years 0001-9999."""
    days = F.floor(seconds / 86400).cast("int")
    return F.when(seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS), F.date_add(F.lit("1970-01-01").cast("date"), days))


def utc_hour(seconds: Column) -> Column:
    """The start of the UTC hour of Unix seconds, in any session time zone."""
    return seconds_to_timestamp(seconds - F.pmod(seconds, F.lit(3600)))


def seconds_to_timestamp(seconds: Column) -> Column:
    in_range = seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def utxo_key(tx_id: str | Column, index: str | Column) -> Column:
    """34-byte UTXO key: the 32-byte transaction id followed by the u16 index, big-endian."""
    return F.concat(col(tx_id), F.unhex(F.lpad(F.hex(col(index)), 4, "0")))


def utxo_struct_key(utxo: str | Column) -> Column:
    u = col(utxo)
    return utxo_key(u.getField("tx_id"), u.getField("output_index"))


def lookup(c: str | Column, table: Mapping[str, str]) -> Column:
    """Exact-match lookup in a literal table; unknown values give null."""
    c = col(c)
    expr = None
    for raw, value in table.items():
        expr = (F.when(c == raw, value)) if expr is None else expr.when(c == raw, value)
    return expr


def consensus_type(c: str | Column = "consensus.type") -> Column:
    """'Genesis' / 'PoAConsensus' in any case, underscores ignored -> genesis / poa_consensus."""
    k = F.lower(F.regexp_replace(col(c), "_", ""))
    return F.when(k == "genesis", "genesis").when(k == "poaconsensus", "poa_consensus")


def export_consensus_type(c: str | Column = "consensus.type") -> Column:
    """Consensus label of the blocks lake table: Genesis or PoAConsensus."""
    k = consensus_type(c)
    return F.when(k == "genesis", "Genesis").when(k == "poa_consensus", "PoAConsensus")


def block_version(c: str | Column = "header.version") -> Column:
    """The only block version, V1, read case-insensitively."""
    return F.when(F.upper(F.trim(col(c))) == "V1", F.lit("V1"))


def tx_type(kind: str | Column = "kind") -> Column:
    return F.lower(col(kind))


def script_result_code(result: str | Column) -> Column:
    """Script result text -> export code: Success 0, Revert 1, Panic 2, GenericFailure(n) n."""
    r = col(result)
    generic = F.regexp_extract(r, r"^GenericFailure\((\d+)\)$", 1)
    return (
        F.when(r == "Success", F.lit(0).cast("bigint"))
        .when(r == "Revert", F.lit(1).cast("bigint"))
        .when(r == "Panic", F.lit(2).cast("bigint"))
        .when(generic != "", wrap_u64(generic.cast("decimal(20,0)")))
    )


def script_result_label(result: str | Column) -> Column:
    """Script result text -> display label: success, revert, panic, generic_failure(n), unknown."""
    r = col(result)
    generic = F.regexp_extract(r, r"^GenericFailure\((\d+)\)$", 1)
    return (
        F.when(r == "Success", "success")
        .when(r == "Revert", "revert")
        .when(r == "Panic", "panic")
        .when(generic != "", F.concat(F.lit("generic_failure("), generic, F.lit(")")))
        .otherwise("unknown")
    )


def tx_status(status: str | Column) -> Column:
    """Executor status text (Success / Failed, any case) -> success / failed."""
    from utxolake.functions.vocab import STATUS_ALIASES

    key = F.lower(F.regexp_replace(col(status), r"[\s_]", ""))
    return lookup(key, STATUS_ALIASES)


def count_or_zero(arr: str | Column) -> Column:
    a = col(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def parse_hex_param(value: str | bytes | bytearray) -> bytes:
    """A binary parameter given as bytes or as hex text (optional 0x, any case)."""
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    text = value.strip()
    if text[:2] in ("0x", "0X"):
        text = text[2:]
    return bytes.fromhex(text)


def height_cursor(*parts: str | Column) -> Column:
    return F.concat_ws("-", *[col(p).cast("string") for p in parts])
