"""Lookups of single records by any of their columns, in cursor order.

A table's columns are derived: ids are hex text, kinds are renamed, u64 values wrapped. A condition on one
is first turned back into a condition on the feed's own columns, which reaches the scan and leaves few
rows to pair, derive and sort. It may let a few rows too many through; the condition on the derived column decides.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from utxolake.functions import vocab
from utxolake.functions.exprs import TWO_63, TWO_64, height_cursor, parse_hex_param, tx_status
from utxolake.operators.normalize import MESSAGE_EVENTS
from utxolake.operators.relational import inputs_table, messages_table, outputs_table, receipts_table, transactions_table
from utxolake.operators.utxo import partial_state, state_columns, utxo_event_rows
from utxolake.schemas import FEED_KEYS, FEED_SCHEMAS
from utxolake.sources.feed import Feed


def utxos_table(feed: Feed) -> DataFrame:
    """The state of each UTXO whose creating output is known, with that output's place and transaction."""
    known = partial_state(utxo_event_rows(feed)).where(F.col("c").isNotNull())
    created = [F.col("c.block_height").alias("block_height"), F.col("c.tx_index").alias("tx_index"), F.col("c.position").alias("output_index")]
    rows = known.select(*created, *state_columns())
    return rows.select("*", F.col("created_tx_id").alias("tx_id"), height_cursor("block_height", "tx_index", "output_index").alias("cursor"))


class Source(NamedTuple):
    """``place``: what the cursor's numbers are. ``origin``: derived column -> columns of ``feed_table``
    (or of its list ``items``) that can hold the value. ``words``: spellings of the feed's kinds."""

    table: Any
    feed_table: str
    place: tuple[str, ...]
    origin: Mapping[str, tuple[str, ...]]
    words: Mapping[str, str]
    items: str | None = None


def _same(*names: str, **renamed) -> dict[str, tuple[str, ...]]:
    return {n: (n,) for n in names} | {k: (v,) if isinstance(v, str) else v for k, v in renamed.items()}


SOURCES = {
    "transactions": Source(transactions_table, "feed_transactions", ("block_height", "tx_index"), _same(
        "blob_id", "bytecode_root", "mint_asset_id", "raw_payload", "receipts_root", "salt", "script", "script_data", type="kind"), {t.capitalize(): t for t in vocab.TX_TYPES}),
    "inputs": Source(inputs_table, "feed_transactions", ("block_height", "tx_index", "input_index"), _same(
        "asset_id", "balance_root", "contract_id", "state_root", "nonce", "data", "predicate", "predicate_data",
        type="kind", owner_id="owner", sender_address="sender", recipient_address="recipient"), vocab.INPUT_KINDS, "inputs"),
    "outputs": Source(outputs_table, "feed_transactions", ("block_height", "tx_index", "output_index"), _same(
        "asset_id", "state_root", "balance_root", "contract_id", type="kind", to_address="to"), vocab.OUTPUT_TYPES, "outputs"),
    "receipts": Source(receipts_table, "feed_receipts", ("block_height", "tx_index", "receipt_index"), _same(
        "asset_id", "digest", "data", "nonce", "sub_id", type="receipt_type", from_contract_id="id", to_contract_id="to",
        contract_id=("id", "contract_id"), to_address="to", sender_address="sender", recipient_address="recipient"), vocab.RECEIPT_TYPES),
    "messages": Source(messages_table, "feed_events", ("block_height", "message_index"), _same(
        "sender", "recipient", "nonce", "data", type="event_type"), MESSAGE_EVENTS),
    "utxos": Source(utxos_table, "feed_transactions", ("block_height", "tx_index", "output_index"), {}, {}),
}
#: Ids in text that come from elsewhere than a source's own feed table.
_OTHER_IDS = {"tx_id", "utxo_id", "asset_id", "to_address", "contract_id", "created_tx_id", "spent_tx_id", "upgrade_purpose"}


def _fields(source: Source) -> StructType:
    schema = StructType.fromDDL(FEED_SCHEMAS[source.feed_table])
    return schema[source.items].dataType.elementType if source.items else schema


def _is_id(source: Source, column: str) -> bool:
    origin = source.origin.get(column, ())
    return column in _OTHER_IDS or any(isinstance(_fields(source)[c].dataType, BinaryType) for c in origin)


def _feed_condition(source: Source, column: str, value: Any) -> Column | None:
    """What a row of the feed table must fulfil for the derived column to have the value; None if nothing is known."""
    names = source.origin.get(column)
    if not names:
        return None
    if _is_id(source, column):
        wanted = [bytes(parse_hex_param(value))]
    else:
        wanted = [kind for kind, word in source.words.items() if word == value]
    holds = lambda row: reduce(Column.__or__, [row(n).isin(wanted) for n in names])
    return F.exists(source.items, lambda x: holds(lambda n: x[n])) if source.items else holds(F.col)


def _numbers(cursor: str, size: int) -> tuple[int, ...]:
    parts = cursor.split("-")
    if len(parts) != size or not all(p.isascii() and p.isdigit() for p in parts):
        raise ValueError(f"bad cursor {cursor!r}: expected {size} decimal numbers joined by '-'")
    return tuple(map(int, parts))


def find_records(feed: Feed, source: str = "transactions", equals: Mapping[str, Any] | None = None,
                 from_height: int = 0, after: str | None = None, limit: int | None = None) -> DataFrame:
    """Full rows of a table whose columns have all the given values, lowest cursors first if limited.

    ``source`` is a key of ``SOURCES``. Ids are given as bytes or as hex text in any case, with or without
    0x; other text matches exactly, and None matches nothing. Only rows from ``from_height`` on and past the
    cursor ``after`` count. Cursors compare as numbers, so pages read one after the other give each match once.
    """
    spec = SOURCES[source]
    past = _numbers(after, len(spec.place)) if after else None
    found = feed.height_range(max(from_height, past[0]) if past else from_height)
    for column, value in (equals or {}).items():
        if value is not None:
            status = source == "transactions" and column in ("tx_id", "status")
            if status:
                condition = F.col("tx_id") == bytes(parse_hex_param(value)) if column == "tx_id" else tx_status("status") == value
            else:
                condition = _feed_condition(spec, column, value)
            if condition is not None:
                table = "feed_statuses" if status else spec.feed_table
                found = found.keys_matching(table, condition, list(FEED_KEYS[table]))
    rows = spec.table(found)
    for column, value in (equals or {}).items():
        if column not in rows.columns:
            raise ValueError(f"{source} has no column {column!r}")
        if value is None:
            rows = rows.where(F.lit(False))
        elif isinstance(rows.schema[column].dataType, BinaryType):
            rows = rows.where(F.col(column) == bytes(parse_hex_param(value)))
        elif _is_id(spec, column):
            rows = rows.where(F.col(column) == "0x" + parse_hex_param(value).hex())
        else:
            wraps = isinstance(value, int) and not isinstance(value, bool) and value >= TWO_63
            rows = rows.where(F.col(column) == F.lit(value - TWO_64 if wraps else value))
    if past:
        rows = rows.where(F.struct(*[F.col(c).cast("bigint").alias(c) for c in spec.place]) > F.struct(*[F.lit(n).cast("bigint").alias(c) for n, c in zip(past, spec.place)]))
    return rows if limit is None else rows.orderBy(*spec.place).limit(limit)


def save_records(feed: Feed, path: str, **search) -> DataFrame:
    """Write the full rows that :func:`find_records` gives to ``path``; return where each stands: cursor, block_height, tx_id, type."""
    find_records(feed, **search).write.mode("overwrite").parquet(path)
    saved = feed.spark.read.parquet(path)
    tx_id = F.col("tx_id") if "tx_id" in saved.columns else F.lit(None).cast("string").alias("tx_id")
    return saved.select("cursor", "block_height", tx_id, "type")
