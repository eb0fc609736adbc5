"""The normalized relational model: blocks, transactions and their child tables, inputs,
outputs, receipts, predicates and bridge messages.

Ids are '0x' lower-case hex text, u64 values are wrapped into bigint, and every row carries its
block's time. Rows are keyed as the model declares (``block_height``; ``tx_id``; ``(tx_id,
position)``; ...). Block time is attached with an equi-join on block height over inputs already
partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.functions import vocab
from utxolake.functions.exprs import (
    block_timestamp,
    block_version,
    consensus_type,
    height_cursor,
    hex_text,
    lookup,
    script_result_label,
    tx_status,
    tx_type,
    utxo_struct_key,
    wrap_u32_to_int,
    wrap_u64,
)
from utxolake.operators.normalize import (
    RECEIPT_FIELD_KINDS,
    exploded_inputs,
    exploded_outputs,
    input_asset_ids,
    input_columns,
    output_columns,
    policy_columns,
    size_columns,
)
from utxolake.sources.feed import Feed


def with_block_time(df: DataFrame, feed: Feed) -> DataFrame:
    return df.join(feed.block_times(), "block_height", "left")


# --------------------------------------------------------------------------- blocks
def blocks_table(feed: Feed) -> DataFrame:
    """One relational row per distinct block, with its propagation delay: the earliest
    delivery minus the block time, in whole milliseconds."""
    b = feed.blocks(["producer", "header", "consensus"])
    h = "header"
    kind = consensus_type("consensus.type")
    genesis = kind == "genesis"
    block_time = block_timestamp(f"{h}.time")
    delay_ms = F.unix_millis("received_at") - (F.col(f"{h}.time") - F.lit(4611686018427387914)) * 1000
    return b.select(
        F.col("height").alias("block_height"),
        wrap_u64(f"{h}.da_height").alias("block_da_height"),
        block_version(f"{h}.version").alias("version"),
        hex_text("producer").alias("producer_address"),
        hex_text(f"{h}.application_hash").alias("header_application_hash"),
        wrap_u32_to_int(f"{h}.consensus_parameters_version").alias("header_consensus_parameters_version"),
        wrap_u64(f"{h}.da_height").alias("header_da_height"),
        hex_text(f"{h}.event_inbox_root").alias("header_event_inbox_root"),
        hex_text(f"{h}.message_outbox_root").alias("header_message_outbox_root"),
        wrap_u32_to_int(f"{h}.message_receipt_count").alias("header_message_receipt_count"),
        hex_text(f"{h}.prev_root").alias("header_prev_root"),
        wrap_u32_to_int(f"{h}.state_transition_bytecode_version")
        .alias("header_state_transition_bytecode_version"),
        block_time.alias("header_time"),
        F.col(f"{h}.transactions_count").alias("header_transactions_count"),
        hex_text(f"{h}.transactions_root").alias("header_transactions_root"),
        block_version(f"{h}.version").alias("header_version"),
        hex_text(F.when(genesis, F.col("consensus.chain_config_hash"))).alias("consensus_chain_config_hash"),
        hex_text(F.when(genesis, F.col("consensus.coins_root"))).alias("consensus_coins_root"),
        kind.alias("consensus_type"),
        hex_text(F.when(genesis, F.col("consensus.contracts_root"))).alias("consensus_contracts_root"),
        hex_text(F.when(genesis, F.col("consensus.messages_root"))).alias("consensus_messages_root"),
        hex_text(F.when(kind == "poa_consensus", F.col("consensus.signature"))).alias("consensus_signature"),
        hex_text(F.when(genesis, F.col("consensus.transactions_root"))).alias("consensus_transactions_root"),
        block_time.alias("block_time"),
        F.current_timestamp().alias("created_at"),
        delay_ms.alias("block_propagation_ms"),
    )


# --------------------------------------------------------------------------- transactions
def _tx_pointer_bytes(p: Column) -> Column:
    """A mint's pointer as 6 bytes: u32 block height then u16 position, both big-endian."""
    return F.when(
        p.isNotNull(),
        F.unhex(F.concat(F.lpad(F.hex(p["block_height"]), 8, "0"), F.lpad(F.hex(p["tx_index"]), 4, "0"))),
    )


def transactions_table(feed: Feed) -> DataFrame:
    cols = [
        "kind", "inputs", "outputs", "witnesses", "policies", "script", "script_data",
        "script_gas_limit", "receipts_root", "salt", "storage_slots", "bytecode_root",
        "bytecode_witness_index", "proof_set", "subsection_index", "subsections_number", "blob_id",
        "upgrade_purpose", "mint_amount", "mint_asset_id", "mint_gas_price", "tx_pointer", "raw_payload",
    ]
    paired = with_block_time(feed.paired(cols, ["tx_id", "status"]), feed)
    kind = F.col("kind")

    def gated(c, k):
        return F.when(kind == k, F.col(c))

    flags = {f"is_{k.lower()}": kind == k for k in ["Blob", "Create", "Mint", "Script", "Upgrade", "Upload"]}
    sizes = dict(zip(
        ["inputs_count", "outputs_count", "witnesses_count", "storage_slots_count", "proof_set_count",
         "script_length", "script_data_length"], size_columns()))
    policy = dict(zip(["tip", "maturity", "witness_limit", "max_fee", "effective_maturity"], policy_columns()))
    up = F.col("upgrade_purpose")
    purpose = F.when(kind == "Upgrade", F.when(up["kind"] == "ConsensusParameters", hex_text(up["checksum"]))
                     .when(up["kind"] == "StateTransition", hex_text(up["root"])))
    return paired.select(
        "block_height",
        hex_text("tx_id").alias("tx_id"),
        "tx_index",
        height_cursor("block_height", "tx_index").alias("cursor"),
        tx_type("kind").alias("type"),
        tx_status("status").alias("status"),
        hex_text(gated("blob_id", "Blob")).alias("blob_id"),
        hex_text(gated("bytecode_root", "Upload")).alias("bytecode_root"),
        gated("bytecode_witness_index", "Upload").alias("bytecode_witness_index"),
        flags["is_blob"].alias("is_blob"),
        flags["is_create"].alias("is_create"),
        flags["is_mint"].alias("is_mint"),
        flags["is_script"].alias("is_script"),
        flags["is_upgrade"].alias("is_upgrade"),
        flags["is_upload"].alias("is_upload"),
        wrap_u64(gated("mint_amount", "Mint")).alias("mint_amount"),
        hex_text(gated("mint_asset_id", "Mint")).alias("mint_asset_id"),
        wrap_u64(gated("mint_gas_price", "Mint")).alias("mint_gas_price"),
        hex_text("raw_payload").alias("raw_payload"),
        hex_text(gated("receipts_root", "Script")).alias("receipts_root"),
        hex_text(gated("salt", "Create")).alias("salt"),
        hex_text(gated("script", "Script")).alias("script"),
        hex_text(gated("script_data", "Script")).alias("script_data"),
        wrap_u64(gated("script_gas_limit", "Script")).alias("script_gas_limit"),
        gated("subsection_index", "Upload").alias("subsection_index"),
        gated("subsections_number", "Upload").alias("subsections_number"),
        _tx_pointer_bytes(gated("tx_pointer", "Mint")).alias("tx_pointer"),
        purpose.alias("upgrade_purpose"),
        wrap_u32_to_int(policy["effective_maturity"]).alias("maturity"),
        sizes["script_length"].cast("int").alias("script_length"),
        sizes["script_data_length"].cast("int").alias("script_data_length"),
        sizes["storage_slots_count"].cast("int").alias("storage_slots_count"),
        sizes["proof_set_count"].cast("int").alias("proof_set_count"),
        sizes["witnesses_count"].cast("int").alias("witnesses_count"),
        sizes["inputs_count"].cast("int").alias("inputs_count"),
        sizes["outputs_count"].cast("int").alias("outputs_count"),
        "block_time",
    )


# --------------------------------------------------------------------------- child tables
def _exploded_child(feed: Feed, array_col: str, kind: str | None = None) -> DataFrame:
    cols = [array_col] + (["kind"] if kind else [])
    paired = feed.paired(cols)
    if kind:
        paired = paired.where(F.col("kind") == kind)
    x = paired.select("block_height", "tx_id", F.posexplode(array_col).alias("position", "v"))
    return with_block_time(x, feed)


def transaction_witness_rows(feed: Feed) -> DataFrame:
    x = _exploded_child(feed, "witnesses")
    return x.select(
        hex_text("tx_id").alias("tx_id"), "position", "block_height",
        hex_text("v").alias("witness_data"), F.octet_length("v").alias("witness_data_length"), "block_time",
    )


def transaction_storage_slot_rows(feed: Feed) -> DataFrame:
    x = _exploded_child(feed, "storage_slots", "Create")
    return x.select(
        hex_text("tx_id").alias("tx_id"), "position", "block_height",
        hex_text("v.key").alias("key"), hex_text("v.value").alias("value"), "block_time",
    )


def transaction_proof_set_rows(feed: Feed) -> DataFrame:
    x = _exploded_child(feed, "proof_set", "Upload")
    return x.select(
        hex_text("tx_id").alias("tx_id"), "position", "block_height",
        hex_text("v").alias("proof_hash"), "block_time",
    )


def transaction_policy_rows(feed: Feed) -> DataFrame:
    paired = feed.paired(["kind", "policies"]).where(F.col("policies").isNotNull() & (F.col("kind") != "Mint"))
    x = with_block_time(paired, feed)
    return x.select(
        hex_text("tx_id").alias("tx_id"), "block_height",
        wrap_u64("policies.tip").alias("tip"),
        F.pmod(F.col("policies.maturity"), F.lit(2**32)).alias("maturity"),
        wrap_u64("policies.witness_limit").alias("witness_limit"),
        wrap_u64("policies.max_fee").alias("max_fee"),
        "block_time",
    )


def transaction_input_asset_rows(feed: Feed) -> DataFrame:
    base = feed.base_asset_id
    paired = feed.paired(["kind", "inputs"]).where(F.col("kind") != "Mint")
    x = paired.select("block_height", "tx_id", F.posexplode(input_asset_ids(base)).alias("position", "asset"))
    return with_block_time(x, feed).select(
        hex_text("tx_id").alias("tx_id"), "position", "block_height",
        hex_text("asset").alias("asset_id"), "block_time",
    )


def transaction_input_contract_rows(feed: Feed) -> DataFrame:
    paired = feed.paired(["kind", "inputs"]).where(F.col("kind") != "Mint")
    ids = F.array_distinct(F.transform(F.filter("inputs", lambda x: x["kind"] == "Contract"), lambda x: x["contract_id"]))
    x = paired.select("block_height", "tx_id", F.explode(ids).alias("contract"))
    return with_block_time(x, feed).select(
        hex_text("tx_id").alias("tx_id"), hex_text("contract").alias("contract_id"), "block_height", "block_time",
    )


def transaction_mint_input_contract_rows(feed: Feed) -> DataFrame:
    paired = feed.paired(["kind", "input_contract"]).where(
        F.col("input_contract").isNotNull() & (F.col("kind") == "Mint"))
    ic = F.col("input_contract")
    return with_block_time(paired, feed).select(
        hex_text("tx_id").alias("tx_id"), "block_height",
        hex_text(ic["balance_root"]).alias("balance_root"),
        hex_text(ic["contract_id"]).alias("contract_id"),
        hex_text(ic["state_root"]).alias("state_root"),
        hex_text(utxo_struct_key(ic["utxo_id"])).alias("utxo_id"),
        ic["tx_pointer"]["block_height"].alias("tx_pointer_height"),
        ic["tx_pointer"]["tx_index"].alias("tx_pointer_index"),
        "block_time",
    )


def transaction_mint_output_contract_rows(feed: Feed) -> DataFrame:
    paired = feed.paired(["kind", "output_contract"]).where(
        F.col("output_contract").isNotNull() & (F.col("kind") == "Mint"))
    oc = F.col("output_contract")
    return with_block_time(paired, feed).select(
        hex_text("tx_id").alias("tx_id"), "block_height",
        hex_text(oc["balance_root"]).alias("balance_root"),
        oc["input_index"].alias("input_index"),
        hex_text(oc["state_root"]).alias("state_root"),
        "block_time",
    )


# --------------------------------------------------------------------------- inputs / outputs / receipts
def inputs_table(feed: Feed) -> DataFrame:
    x = exploded_inputs(feed)
    n = x.select("block_height", "tx_index", "input_index", "tx_id", *input_columns("i"))
    n = with_block_time(n, feed)
    return n.select(
        hex_text("tx_id").alias("tx_id"), "block_height", "tx_index", "input_index",
        height_cursor("block_height", "tx_index", "input_index").alias("cursor"),
        "type",
        hex_text("utxo_id").alias("utxo_id"),
        wrap_u64("amount").alias("amount"),
        hex_text("asset_id").alias("asset_id"),
        hex_text("owner").alias("owner_id"),
        hex_text("balance_root").alias("balance_root"),
        hex_text("contract_id").alias("contract_id"),
        hex_text("state_root").alias("state_root"),
        hex_text("sender").alias("sender_address"),
        hex_text("recipient").alias("recipient_address"),
        hex_text("nonce").alias("nonce"),
        hex_text("data").alias("data"),
        F.when(F.col("type") == "message", F.octet_length("data")).alias("data_length"),
        "witness_index",
        wrap_u64("predicate_gas_used").alias("predicate_gas_used"),
        hex_text("predicate").alias("predicate"),
        hex_text("predicate_data").alias("predicate_data"),
        F.col("predicate_length").cast("int").alias("predicate_length"),
        F.col("predicate_data_length").cast("int").alias("predicate_data_length"),
        "block_time",
    )


def outputs_table(feed: Feed) -> DataFrame:
    x = exploded_outputs(feed)
    n = with_block_time(x.select("block_height", "tx_index", "output_index", "tx_id", *output_columns("o")), feed)
    return n.select(
        hex_text("tx_id").alias("tx_id"), "block_height", "tx_index", "output_index",
        height_cursor("block_height", "tx_index", "output_index").alias("cursor"),
        "type",
        wrap_u64("amount").alias("amount"),
        hex_text("asset_id").alias("asset_id"),
        hex_text("to").alias("to_address"),
        hex_text("state_root").alias("state_root"),
        hex_text("balance_root").alias("balance_root"),
        "input_index",
        hex_text("contract_id").alias("contract_id"),
        "block_time",
    )


_REGISTER_KINDS = {
    "pc": ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer", "TransferOut", "Mint", "Burn"],
    "is": ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer", "TransferOut", "Mint", "Burn"],
    "gas": ["Call"],
    "ptr": ["ReturnData", "LogData"],
    "len": ["ReturnData", "LogData", "MessageOut"],
    "digest": ["ReturnData", "LogData", "MessageOut"],
    "ra": ["Revert", "Log", "LogData"],
    "rb": ["Log", "LogData"],
    "rc": ["Log"],
    "rd": ["Log"],
}


def receipt_table_columns() -> list[Column]:
    kind = F.col("receipt_type")

    def of(c, kinds):
        return F.when(kind.isin(kinds), F.col(c))

    def reg(c):
        return of(c, _REGISTER_KINDS[c])

    id_only = ["Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "TransferOut"]
    return [
        hex_text("tx_id").alias("tx_id"), "block_height", "tx_index", "receipt_index",
        height_cursor("block_height", "tx_index", "receipt_index").alias("cursor"),
        lookup(kind, vocab.RECEIPT_TYPES).alias("type"),
        hex_text(of("id", ["Call", "Transfer"])).alias("from_contract_id"),
        hex_text(of("to", ["Call", "Transfer"])).alias("to_contract_id"),
        wrap_u64(of("amount", RECEIPT_FIELD_KINDS["amount"])).alias("amount"),
        hex_text(of("asset_id", RECEIPT_FIELD_KINDS["asset_id"])).alias("asset_id"),
        wrap_u64(reg("gas")).alias("gas"),
        hex_text(F.when(kind.isin(id_only), F.col("id")).when(kind.isin("Mint", "Burn"), F.col("contract_id")))
        .alias("contract_id"),
        wrap_u64(reg("pc")).alias("pc"),
        wrap_u64(reg("is")).alias("is"),
        wrap_u64(of("val", RECEIPT_FIELD_KINDS["val"])).alias("val"),
        wrap_u64(reg("ptr")).alias("ptr"),
        wrap_u64(reg("len")).alias("len"),
        hex_text(reg("digest")).alias("digest"),
        hex_text(of("data", RECEIPT_FIELD_KINDS["data"])).alias("data"),
        wrap_u64(reg("ra")).alias("ra"),
        wrap_u64(reg("rb")).alias("rb"),
        wrap_u64(reg("rc")).alias("rc"),
        wrap_u64(reg("rd")).alias("rd"),
        hex_text(of("to", ["TransferOut"])).alias("to_address"),
        of("reason", ["Panic"]).alias("panic_reason"),
        of("instruction", ["Panic"]).alias("panic_instruction"),
        F.when(kind == "ScriptResult", script_result_label("result")).alias("result"),
        wrap_u64(of("gas_used", ["ScriptResult"])).alias("gas_used"),
        hex_text(of("sender", ["MessageOut"])).alias("sender_address"),
        hex_text(of("recipient", ["MessageOut"])).alias("recipient_address"),
        hex_text(of("nonce", ["MessageOut"])).alias("nonce"),
        hex_text(of("sub_id", ["Mint", "Burn"])).alias("sub_id"),
        "block_time",
    ]


RECEIPT_TABLE_FEED_COLUMNS = [
    "receipt_type", "id", "to", "amount", "asset_id", "gas", "pc", "is", "val", "ptr", "len",
    "digest", "data", "ra", "rb", "rc", "rd", "reason", "instruction", "contract_id", "result",
    "gas_used", "sender", "recipient", "nonce", "sub_id",
]


def receipts_table(feed: Feed, receipts: DataFrame | None = None) -> DataFrame:
    """One sparse relational row per receipt of a paired status, keeping ``pc`` and position."""
    rec = receipts if receipts is not None else feed.paired_receipts(RECEIPT_TABLE_FEED_COLUMNS)
    return with_block_time(rec, feed).select(*receipt_table_columns())


# --------------------------------------------------------------------------- predicates / messages
def predicate_use_rows(feed: Feed) -> DataFrame:
    """Coin inputs of paired transactions that carry non-empty predicate bytecode (binary ids)."""
    x = exploded_inputs(feed)
    return x.where(
        F.col("i.kind").isin(vocab.COIN_INPUTS) & (F.coalesce(F.octet_length("i.predicate"), F.lit(0)) > 0)
    ).select(
        F.col("i.owner").alias("predicate_address"), "tx_id", "block_height", "tx_index", "input_index",
        F.col("i.asset_id").alias("asset_id"), F.col("i.predicate").alias("bytecode"),
        F.lit(None).cast("binary").alias("blob_id"),
    )


def predicate_transactions(feed: Feed) -> DataFrame:
    uses = with_block_time(predicate_use_rows(feed), feed)
    return uses.select(
        hex_text("predicate_address").alias("predicate_address"), hex_text("tx_id").alias("tx_id"),
        "block_height", "tx_index", "input_index", hex_text("asset_id").alias("asset_id"),
        hex_text("bytecode").alias("bytecode"), hex_text("blob_id").alias("blob_id"),
        height_cursor("block_height", "tx_index", "input_index").alias("cursor"), "block_time",
    )


def predicates_table(feed: Feed) -> DataFrame:
    """One row per predicate address, described by its first use; aggregated map-side first,
    so an address used by a large share of inputs is not collected into one task."""
    uses = predicate_use_rows(feed)
    order = F.struct("block_height", "tx_index", "input_index")
    first = uses.groupBy("predicate_address").agg(
        F.min_by(F.struct("bytecode", "blob_id", "block_height", "tx_id"), order).alias("f"),
        F.count(F.lit(1)).alias("uses"),
    ).select("predicate_address", "f.*", "uses")
    first = with_block_time(first, feed)
    return first.select(
        hex_text("predicate_address").alias("predicate_address"),
        hex_text("bytecode").alias("bytecode"),
        hex_text("blob_id").alias("blob_id"),
        F.col("block_height").alias("first_block_height"),
        hex_text("tx_id").alias("first_tx_id"),
        "block_time",
        "uses",
    )


def messages_table(feed: Feed) -> DataFrame:
    from utxolake.operators.normalize import extract_messages

    m = with_block_time(extract_messages(feed), feed)
    return m.select(
        "block_height", "message_index",
        height_cursor("block_height", "message_index").alias("cursor"),
        "type",
        hex_text("sender").alias("sender"),
        hex_text("recipient").alias("recipient"),
        hex_text("nonce").alias("nonce"),
        wrap_u64("amount").alias("amount"),
        hex_text("data").alias("data"),
        wrap_u64("da_height").alias("da_height"),
        "block_time",
        F.current_timestamp().alias("updated_at"),
    )


RELATIONAL_TABLES = {
    "blocks": blocks_table,
    "transactions": transactions_table,
    "transaction_witnesses": transaction_witness_rows,
    "transaction_storage_slots": transaction_storage_slot_rows,
    "transaction_proof_set": transaction_proof_set_rows,
    "transaction_policies": transaction_policy_rows,
    "transaction_input_asset_ids": transaction_input_asset_rows,
    "transaction_input_contracts": transaction_input_contract_rows,
    "transaction_input_contract": transaction_mint_input_contract_rows,
    "transaction_output_contract": transaction_mint_output_contract_rows,
    "inputs": inputs_table,
    "outputs": outputs_table,
    "receipts": receipts_table,
    "predicates": predicates_table,
    "predicate_transactions": predicate_transactions,
    "messages": messages_table,
}
