"""Blocks, inputs and outputs as wire JSON documents, and back.

One pair of functions driven by the schema: binary values are '0x' hex text, numbers are full decimal
strings but for small counts and positions, and nulls are explicit. Decoding with the same schema
gives the encoded values again.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType, StringType, StructField, StructType

from utxolake.functions.exprs import block_unix_time, block_version, consensus_type, hex_text
from utxolake.operators.normalize import block_tx_counts, exploded_inputs, exploded_outputs, input_fields, output_fields
from utxolake.sources.feed import Feed

#: Numbers that are JSON numbers rather than text, besides positions and lengths.
SMALL_NUMBERS = ("time", "transaction_count", "transactions_count")

_HEADER = ["application_hash", "consensus_parameters_version", "da_height", "event_inbox_root", "message_outbox_root", "message_receipt_count",
           "prev_root", "state_transition_bytecode_version", "transactions_count", "transactions_root"]
_GENESIS = ["chain_config_hash", "coins_root", "contracts_root", "messages_root", "transactions_root"]
_POINTER = {"utxo_id": ("tx_id", "output_index"), "tx_pointer": ("block_height", "tx_index")}
INPUT_FIELDS = {
    "Coin": ["utxo_id", "owner", "amount", "asset_id", "witness_index", "predicate_gas_used", "predicate", "predicate_data", "tx_pointer"],
    "Contract": ["utxo_id", "contract_id", "balance_root", "state_root", "tx_pointer"],
    "Message": ["amount", "witness_index", "predicate_gas_used", "predicate", "predicate_data", "predicate_length", "predicate_data_length",
                "sender", "recipient", "nonce", "data"],
}
OUTPUT_FIELDS = {
    "Coin": ["to", "amount", "asset_id"], "Change": ["to", "amount", "asset_id"], "Variable": ["to", "amount", "asset_id"],
    "Contract": ["input_index", "balance_root", "state_root"], "ContractCreated": ["contract_id", "state_root"],
}


def _is_text(name: str, dtype: DataType) -> bool:
    return isinstance(dtype, NumericType) and name not in SMALL_NUMBERS and not name.endswith(("_index", "_length"))


def _wire(value: Column, dtype: DataType, name: str) -> Column:
    if isinstance(dtype, StructType):
        return F.when(value.isNotNull(), F.struct(*[_wire(value[f.name], f.dataType, f.name).alias(f.name) for f in dtype]))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: _wire(x, dtype.elementType, name))
    return hex_text(value) if isinstance(dtype, BinaryType) else value.cast("string") if _is_text(name, dtype) else value


def to_document(value: Column, dtype: StructType) -> Column:
    """A struct of type ``dtype`` as JSON text."""
    return F.to_json(_wire(value, dtype, ""), {"ignoreNullFields": "false"})


def _wire_type(dtype: DataType, name: str) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _wire_type(f.dataType, f.name)) for f in dtype])
    if isinstance(dtype, ArrayType):
        return ArrayType(_wire_type(dtype.elementType, name))
    return StringType() if isinstance(dtype, BinaryType) or _is_text(name, dtype) else dtype


def _typed(value: Column, dtype: DataType, name: str) -> Column:
    if isinstance(dtype, StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType, f.name).alias(f.name) for f in dtype]))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: _typed(x, dtype.elementType, name))
    return F.unhex(F.substring(value, 3, 1 << 30)) if isinstance(dtype, BinaryType) else value.cast(dtype)


def from_document(json: str | Column, dtype: StructType) -> Column:
    """The struct that :func:`to_document` encoded with the same type."""
    return _typed(F.from_json(json, _wire_type(dtype, "")), dtype, "")


class Entities(NamedTuple):
    """``rows`` with a ``kind``; each kind has an entity of its own fields."""

    rows: DataFrame
    kind: Column
    variants: dict[str, Column]

    def types(self) -> dict[str, StructType]:
        return {f.name: f.dataType for f in self.rows.select(*[entity.alias(k) for k, entity in self.variants.items()]).schema}

    def documents(self) -> Column:
        types = self.types()
        return F.coalesce(*[F.when(self.kind == k, to_document(entity, types[k])) for k, entity in self.variants.items()])


def block_entities(feed: Feed) -> Entities:
    """Blocks by type of consensus."""
    rows = feed.blocks(["block_id", "producer", "header", "consensus"]).join(block_tx_counts(feed), "height", "left").withColumn("block_height", F.col("height"))
    version, time = block_version("header.version").alias("version"), block_unix_time("header.time").alias("time")
    header = F.struct(*[F.col(f"header.{c}").alias(c) for c in _HEADER], F.col("block_id").alias("id"), "height", time, version)

    def block(kind: str, fields: list[str]) -> Column:
        consensus = F.struct(F.lit(kind).alias("type"), *[F.col(f"consensus.{c}").alias(c) for c in fields])
        return F.struct("height", F.col("block_id").alias("id"), "producer", version, F.coalesce("tx_positions", F.lit(0)).cast("bigint").alias("transaction_count"),
                        header.alias("header"), consensus.alias("consensus"))

    return Entities(rows, consensus_type("consensus.type"), {"genesis": block("Genesis", _GENESIS), "poa_consensus": block("PoAConsensus", ["signature"])})


def _by_type(rows: DataFrame, fields: dict[str, Column], kinds: dict[str, list[str]]) -> Entities:
    snake = lambda kind: re.sub(r"(?<=[a-z])(?=[A-Z])", "_", kind).lower()
    variants = {snake(kind): F.struct(F.lit(kind).alias("type"), *[fields[f].alias(f) for f in names]) for kind, names in kinds.items()}
    return Entities(rows, fields["type"], variants)


def input_entities(feed: Feed) -> Entities:
    """Inputs by type; ids of UTXOs and pointers to transactions are objects."""
    pointer = lambda name, parts: F.when(F.col(f"i.{name}").isNotNull(), F.struct(*[F.col(f"i.{name}.{c}").alias(c) for c in parts]))
    fields = input_fields("i") | {name: pointer(name, parts) for name, parts in _POINTER.items()}
    return _by_type(exploded_inputs(feed).withColumn("item_index", F.col("input_index")), fields, INPUT_FIELDS)


def output_entities(feed: Feed) -> Entities:
    """Outputs by type."""
    return _by_type(exploded_outputs(feed).withColumn("item_index", F.col("output_index")), output_fields("o"), OUTPUT_FIELDS)


def encode_entity_documents(feed: Feed) -> DataFrame:
    """One JSON document for each block, input and output, with the place it has in the chain."""
    found = []
    for name, entities in {"block": block_entities(feed), "input": input_entities(feed), "output": output_entities(feed)}.items():
        place = [F.col(c) if c in entities.rows.columns else F.lit(None).cast("int").alias(c) for c in ("tx_index", "item_index")]
        found.append(entities.rows.select(F.lit(name).alias("entity"), "block_height", *place, entities.documents().alias("json")))
    return reduce(DataFrame.union, found)
