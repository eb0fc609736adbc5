"""Domain records -> the three lake tables (blocks, transactions, receipts) and block headers.

Lake rows are flat camelCase records with binary ids and u64 values wrapped into signed longs.
Block context (time, height, version, producer) is copied onto transaction and receipt rows by a
join on block height; both sides are already hash-partitioned on it, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from utxolake.functions import vocab
from utxolake.functions.exprs import (
    block_unix_time,
    block_version,
    export_consensus_type,
    hex_text,
    lookup,
    script_result_code,
    tx_status,
    tx_type,
    utxo_struct_key,
    wrap_u64,
)
from utxolake.operators.normalize import (
    block_tx_counts,
    input_asset_ids,
    input_fields,
    output_fields,
    policy_columns,
    size_columns,
)
from utxolake.schemas import FEED_SCHEMAS
from utxolake.sources.feed import Feed, table_path

LAKE_TABLES = ("blocks", "transactions", "receipts")


# --------------------------------------------------------------------------- blocks
def block_columns() -> list[Column]:
    h = "header"
    return [
        F.col("height"),
        block_unix_time(f"{h}.time").alias("time"),
        F.coalesce("tx_positions", F.lit(0)).cast("bigint").alias("transactionsCount"),
        F.col(f"{h}.transactions_root").alias("transactionsRoot"),
        F.col(f"{h}.application_hash").alias("applicationHash"),
        F.col(f"{h}.consensus_parameters_version").alias("consensusParametersVersion"),
        wrap_u64(f"{h}.da_height").alias("daHeight"),
        F.col(f"{h}.event_inbox_root").alias("eventInboxRoot"),
        F.col("block_id").alias("id"),
        F.col(f"{h}.message_outbox_root").alias("messageOutboxRoot"),
        F.col(f"{h}.message_receipt_count").alias("messageReceiptCount"),
        F.col(f"{h}.prev_root").alias("prevRoot"),
        F.col(f"{h}.state_transition_bytecode_version").alias("stateTransitionBytecodeVersion"),
        block_version(f"{h}.version").alias("version"),
        export_consensus_type("consensus.type").alias("consensusType"),
        F.when(export_consensus_type("consensus.type") == "PoAConsensus", F.col("consensus.signature"))
        .alias("poaConsensusDataSignature"),
        F.col("producer"),
    ]


def export_blocks(feed: Feed) -> DataFrame:
    """The 17-column blocks lake table, one row per distinct height."""
    blocks = feed.blocks(["block_id", "producer", "header", "consensus"])
    return blocks.join(block_tx_counts(feed), "height", "left").select(*block_columns())


def export_block_headers(feed: Feed) -> DataFrame:
    """Block headers with lineage: the file each kept row came from, fields that did not fit the
    fixed schema (``rescuedData``) and the job's processing times in Unix milliseconds."""
    blocks = feed.blocks(["block_id", "header"], with_source_file=True)
    rescued = _rescued(feed)
    blocks = blocks.withColumn("rescuedData", F.lit(None).cast("string")) if rescued is None else blocks.join(rescued, "height", "left")
    h = "header"
    now_ms = F.unix_millis(F.current_timestamp())
    return blocks.select(
        F.col(f"{h}.application_hash").alias("applicationHash"),
        F.col(f"{h}.consensus_parameters_version").alias("consensusParametersVersion"),
        wrap_u64(f"{h}.da_height").alias("daHeight"),
        F.col(f"{h}.event_inbox_root").alias("eventInboxRoot"),
        F.col("block_id").alias("id"),
        F.col("height"),
        F.col(f"{h}.message_outbox_root").alias("messageOutboxRoot"),
        F.col(f"{h}.message_receipt_count").alias("messageReceiptCount"),
        F.col(f"{h}.prev_root").alias("prevRoot"),
        F.col(f"{h}.state_transition_bytecode_version").alias("stateTransitionBytecodeVersion"),
        block_unix_time(f"{h}.time").alias("time"),
        F.col(f"{h}.transactions_count").cast("bigint").alias("transactionsCount"),
        F.col(f"{h}.transactions_root").alias("transactionsRoot"),
        block_version(f"{h}.version").alias("version"),
        "rescuedData",
        now_ms.alias("updatedAt"),
        now_ms.alias("ingestedAt"),
        F.col("source_file_path").alias("sourceFilePath"),
    )


def _rescued(feed: Feed) -> DataFrame | None:
    """height, rescuedData: the values of landed block columns that the fixed schema has no place for,
    as JSON text; None if the files hold no such columns. The earliest delivery counts."""
    if feed.root is None:
        return None
    landed = feed.spark.read.parquet(table_path(feed.root, "feed_blocks"))
    known = StructType.fromDDL(FEED_SCHEMAS["feed_blocks"]).fieldNames()
    extra = [c for c in landed.columns if c not in known]
    if not extra:
        return None
    values = F.when(F.coalesce(*[F.col(c).cast("string") for c in extra]).isNotNull(), F.to_json(F.struct(*extra)))
    return landed.groupBy("height").agg(F.min_by(F.struct(values.alias("text")), "received_at").alias("kept")).select("height", F.col("kept.text").alias("rescuedData"))


def block_context(feed: Feed) -> DataFrame:
    """block_height -> the five context columns carried by transaction and receipt rows."""
    return feed.blocks(["block_id", "producer", "header"]).select(
        F.col("height").alias("block_height"),
        block_unix_time("header.time").alias("blockTime"),
        F.col("block_id").alias("blockId"),
        block_version("header.version").alias("blockVersion"),
        F.col("producer").alias("blockProducer"),
    )


# --------------------------------------------------------------------------- transactions
def _pointer(p: Column) -> Column:
    return F.when(
        p.isNotNull(),
        F.struct(p["block_height"].alias("blockHeight"), p["tx_index"].alias("txIndex")),
    )


def lake_inputs() -> Column:
    """Inputs regrouped by kind for the transactions lake table, order kept within each kind."""

    def contract(x):
        n = input_fields(x)
        return F.struct(
            n["balance_root"].alias("balanceRoot"), n["contract_id"].alias("contractId"),
            n["state_root"].alias("stateRoot"), _pointer(x["tx_pointer"]).alias("txPointer"),
            hex_text(n["utxo_id"]).alias("utxoId"),
        )

    def coin(x):
        n = input_fields(x)
        return F.struct(
            wrap_u64(n["amount"]).alias("amount"), n["asset_id"].alias("assetId"),
            n["owner"].alias("owner"), n["predicate"].alias("predicate"),
            n["predicate_data"].alias("predicateData"),
            wrap_u64(n["predicate_gas_used"]).alias("predicateGasUsed"),
            _pointer(x["tx_pointer"]).alias("txPointer"), hex_text(n["utxo_id"]).alias("utxoId"),
            n["witness_index"].cast("bigint").alias("witnessIndex"),
        )

    def message(x):
        n = input_fields(x)
        return F.struct(
            wrap_u64(n["amount"]).alias("amount"), n["data"].alias("data"), n["nonce"].alias("nonce"),
            n["predicate"].alias("predicate"), n["predicate_length"].alias("predicateLength"),
            n["predicate_data"].alias("predicateData"),
            wrap_u64(n["predicate_gas_used"]).alias("predicateGasUsed"),
            n["predicate_data_length"].alias("predicateDataLength"),
            n["recipient"].alias("recipient"), n["sender"].alias("sender"),
            n["witness_index"].cast("bigint").alias("witnessIndex"),
        )

    inputs = F.coalesce(F.col("inputs"), F.array())
    return F.struct(
        F.transform(F.filter(inputs, lambda x: x["kind"] == "Contract"), contract).alias("contractInputs"),
        F.transform(F.filter(inputs, lambda x: x["kind"].isin(vocab.COIN_INPUTS)), coin).alias("coinInputs"),
        F.transform(F.filter(inputs, lambda x: x["kind"].isin(vocab.MESSAGE_INPUTS)), message)
        .alias("messageInputs"),
        F.transform(inputs, lambda x: lookup(x["kind"], vocab.INPUT_KINDS)).alias("inputTypes"),
    )


def lake_outputs() -> Column:
    def coinlike(x):
        n = output_fields(x)
        return F.struct(wrap_u64(n["amount"]).alias("amount"), n["asset_id"].alias("assetId"), n["to"].alias("to"))

    def contract(x):
        n = output_fields(x)
        return F.struct(
            n["balance_root"].alias("balanceRoot"), n["input_index"].cast("bigint").alias("inputIndex"),
            n["state_root"].alias("stateRoot"),
        )

    def created(x):
        n = output_fields(x)
        return F.struct(n["contract_id"].alias("contractId"), n["state_root"].alias("stateRoot"))

    outputs = F.coalesce(F.col("outputs"), F.array())

    def of(kind):
        return F.filter(outputs, lambda x: x["kind"] == kind)

    return F.struct(
        F.transform(of("Coin"), coinlike).alias("coinOutputs"),
        F.transform(of("Contract"), contract).alias("contractOutputs"),
        F.transform(of("Change"), coinlike).alias("changeOutputs"),
        F.transform(of("Variable"), coinlike).alias("variableOutputs"),
        F.transform(of("ContractCreated"), created).alias("contractCreatedOutputs"),
        F.transform(outputs, lambda x: lookup(x["kind"], vocab.OUTPUT_TYPES)).alias("outputTypes"),
    )


TX_FEED_COLUMNS = [
    "kind", "inputs", "outputs", "witnesses", "policies", "script", "script_data",
    "script_gas_limit", "receipts_root", "salt", "storage_slots", "bytecode_root",
    "bytecode_witness_index", "proof_set", "subsection_index", "subsections_number", "blob_id",
    "upgrade_purpose", "input_contract", "output_contract", "mint_amount", "mint_asset_id",
    "mint_gas_price", "tx_pointer", "raw_payload",
]


def transaction_lake_columns(base_asset_id: bytes) -> list[Column]:
    """The 48 transactions lake columns over a paired transaction joined to its block context."""
    kind = F.col("kind")
    gated = {c: F.when(kind == k, F.col(c)) for c, k in {
        "script_gas_limit": "Script", "receipts_root": "Script", "salt": "Create",
        "mint_amount": "Mint", "mint_asset_id": "Mint", "mint_gas_price": "Mint",
        "bytecode_root": "Upload", "subsection_index": "Upload", "subsections_number": "Upload",
        "blob_id": "Blob", "bytecode_witness_index": "Upload", "proof_set": "Upload",
        "storage_slots": "Create", "script": "Script", "script_data": "Script",
        "upgrade_purpose": "Upgrade", "input_contract": "Mint", "output_contract": "Mint",
        "tx_pointer": "Mint",
    }.items()}
    not_mint = kind != "Mint"
    policy = dict(zip(["tip", "maturity", "witness_limit", "max_fee", "effective_maturity"], policy_columns()))
    sizes = dict(zip(
        ["inputsCount", "outputsCount", "witnessesCount", "storageSlotsCount", "proofSetCount",
         "scriptLength", "scriptDataLength"], size_columns()))
    ic = gated["input_contract"]
    oc = gated["output_contract"]
    up = gated["upgrade_purpose"]
    is_cp = up["kind"] == "ConsensusParameters"
    is_st = up["kind"] == "StateTransition"
    inputs_nonempty = F.coalesce(F.size("inputs"), F.lit(0)) > 0
    contract_ids = F.transform(F.filter("inputs", lambda x: x["kind"] == "Contract"), lambda x: x["contract_id"])
    return [
        F.col("block_height").alias("blockHeight"),
        F.col("blockTime"),
        F.col("blockId"),
        F.col("blockVersion"),
        F.col("blockProducer"),
        tx_status("status").alias("status"),
        F.col("tx_id").alias("id"),
        tx_type("kind").alias("type"),
        _pointer(gated["tx_pointer"]).alias("txPointer"),
        gated["bytecode_root"].alias("bytecodeRoot"),
        gated["bytecode_witness_index"].cast("bigint").alias("bytecodeWitnessIndex"),
        gated["blob_id"].alias("blobId"),
        policy["effective_maturity"].alias("maturity"),
        wrap_u64(gated["mint_amount"]).alias("mintAmount"),
        gated["mint_asset_id"].alias("mintAssetId"),
        wrap_u64(gated["mint_gas_price"]).alias("mintGasPrice"),
        gated["receipts_root"].alias("receiptsRoot"),
        gated["salt"].alias("salt"),
        wrap_u64(gated["script_gas_limit"]).alias("scriptGasLimit"),
        gated["subsection_index"].cast("bigint").alias("subsectionIndex"),
        gated["subsections_number"].cast("bigint").alias("subsectionsNumber"),
        input_asset_ids(base_asset_id).alias("inputAssetIds"),
        gated["proof_set"].alias("proofSet"),
        F.when(ic.isNotNull(), F.struct(
            ic["balance_root"].alias("balanceRoot"), ic["contract_id"].alias("contractId"),
            ic["state_root"].alias("stateRoot"), _pointer(ic["tx_pointer"]).alias("txPointer"),
            hex_text(utxo_struct_key(ic["utxo_id"])).alias("utxoId"),
        )).alias("inputContract"),
        F.when(oc.isNotNull(), F.struct(
            oc["balance_root"].alias("balanceRoot"), oc["input_index"].cast("bigint").alias("inputIndex"),
            oc["state_root"].alias("stateRoot"),
        )).alias("outputContract"),
        F.when(not_mint & F.col("policies").isNotNull(), F.struct(
            policy["maturity"].alias("maturity"), wrap_u64(policy["max_fee"]).alias("maxFee"),
            wrap_u64(policy["tip"]).alias("tip"), wrap_u64(policy["witness_limit"]).alias("witnessLimit"),
        )).alias("policies"),
        F.col("raw_payload").alias("rawPayload"),
        gated["script"].alias("script"),
        gated["script_data"].alias("scriptData"),
        gated["storage_slots"].alias("storageSlots"),
        F.when(up.isNotNull(), F.struct(
            up["kind"].alias("purposeType"),
            F.when(is_cp, up["witness_index"]).cast("bigint").alias("witnessIndex"),
            F.when(is_cp, up["checksum"]).alias("checksum"),
            F.when(is_st, up["root"]).alias("root"),
        )).alias("upgradePurpose"),
        F.when(not_mint, F.col("witnesses")).alias("witnesses"),
        sizes["scriptLength"].alias("scriptLength"),
        sizes["scriptDataLength"].alias("scriptDataLength"),
        sizes["storageSlotsCount"].alias("storageSlotsCount"),
        sizes["proofSetCount"].alias("proofSetCount"),
        sizes["witnessesCount"].alias("witnessesCount"),
        sizes["inputsCount"].alias("inputsCount"),
        sizes["outputsCount"].alias("outputsCount"),
        (kind == "Create").alias("isCreate"),
        (kind == "Mint").alias("isMint"),
        (kind == "Script").alias("isScript"),
        (kind == "Upgrade").alias("isUpgrade"),
        (kind == "Upload").alias("isUpload"),
        (kind == "Blob").alias("isBlob"),
        F.when(inputs_nonempty, contract_ids).alias("inputContracts"),
        lake_inputs().alias("inputs"),
        lake_outputs().alias("outputs"),
    ]


def export_transactions(feed: Feed, keep_order: bool = False) -> DataFrame:
    """The 48-column transactions lake table: one row per paired transaction, led by its block's
    context. ``inputContracts`` keeps input order and repeats and is null without inputs."""
    paired = feed.paired(TX_FEED_COLUMNS, ["tx_id", "status"])
    rows = paired.join(block_context(feed), "block_height", "left")
    cols = transaction_lake_columns(feed.base_asset_id)
    if keep_order:
        cols = cols + [F.col("tx_index").alias("_tx_index")]
    return rows.select(*cols)


def group_inputs_by_kind(feed: Feed) -> DataFrame:
    """Inputs regrouped into contract, coin and message arrays plus the kinds in input order."""
    paired = feed.paired(["inputs"])
    inputs = F.coalesce(F.col("inputs"), F.array())

    def contract(x):
        n = input_fields(x)
        return F.struct(n["contract_id"].alias("contract_id"), n["utxo_id"].alias("utxo_id"))

    def coin(x):
        n = input_fields(x)
        return F.struct(
            n["utxo_id"].alias("utxo_id"), n["owner"].alias("owner"),
            wrap_u64(n["amount"]).alias("amount"), n["asset_id"].alias("asset_id"),
        )

    def message(x):
        n = input_fields(x)
        return F.struct(
            n["nonce"].alias("nonce"), n["sender"].alias("sender"), n["recipient"].alias("recipient"),
            wrap_u64(n["amount"]).alias("amount"), n["data"].alias("data"),
        )

    return paired.select(
        "block_height", "tx_index", "tx_id",
        F.transform(F.filter(inputs, lambda x: x["kind"] == "Contract"), contract).alias("contract"),
        F.transform(F.filter(inputs, lambda x: x["kind"].isin(vocab.COIN_INPUTS)), coin).alias("coin"),
        F.transform(F.filter(inputs, lambda x: x["kind"].isin(vocab.MESSAGE_INPUTS)), message).alias("message"),
        F.transform(inputs, lambda x: lookup(x["kind"], vocab.INPUT_KINDS)).alias("input_types"),
    )


def group_outputs_by_kind(feed: Feed) -> DataFrame:
    """Outputs regrouped into five arrays by kind plus the kinds in output order."""
    paired = feed.paired(["outputs"])
    outputs = F.coalesce(F.col("outputs"), F.array())

    def of(kind):
        return F.filter(outputs, lambda x: x["kind"] == kind)

    def coinlike(x):
        return F.struct(x["to"].alias("to"), wrap_u64(x["amount"]).alias("amount"), x["asset_id"].alias("asset_id"))

    return paired.select(
        "block_height", "tx_index", "tx_id",
        F.transform(of("Coin"), coinlike).alias("coin"),
        F.transform(of("Contract"), lambda x: F.struct(
            x["input_index"].alias("input_index"), x["balance_root"].alias("balance_root"),
            x["state_root"].alias("state_root"))).alias("contract"),
        F.transform(of("Change"), coinlike).alias("change"),
        F.transform(of("Variable"), coinlike).alias("variable"),
        F.transform(of("ContractCreated"), lambda x: F.struct(
            x["contract_id"].alias("contract_id"), x["state_root"].alias("state_root"))).alias("contract_created"),
        F.transform(outputs, lambda x: lookup(x["kind"], vocab.OUTPUT_TYPES)).alias("output_types"),
    )


# --------------------------------------------------------------------------- receipts
_WITH_ID = ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer", "TransferOut"]

# Lake receipt column -> (source expression, receipt kinds that carry it).
RECEIPT_LAKE_FIELDS: dict[str, tuple] = {
    "amount": ("amount", ["Call", "Transfer", "TransferOut", "MessageOut"]),
    "assetId": ("asset_id", ["Call", "Transfer", "TransferOut"]),
    "contractId": (None, None),
    "data": ("data", ["ReturnData", "LogData", "MessageOut"]),
    "digest": ("digest", ["ReturnData", "LogData", "MessageOut"]),
    "gas": ("gas", ["Call"]),
    "gasUsed": ("gas_used", ["ScriptResult"]),
    "id": ("id", _WITH_ID),
    "is": ("is", _WITH_ID + ["Mint", "Burn"]),
    "len": ("len", ["ReturnData", "LogData", "MessageOut"]),
    "nonce": ("nonce", ["MessageOut"]),
    "param1": ("param1", ["Call"]),
    "param2": ("param2", ["Call"]),
    "ptr": ("ptr", ["ReturnData", "LogData"]),
    "ra": ("ra", ["Revert", "Log", "LogData"]),
    "rb": ("rb", ["Log", "LogData"]),
    "rc": ("rc", ["Log"]),
    "rd": ("rd", ["Log"]),
    "reasonReason": ("reason", ["Panic"]),
    "reasonInstruction": ("instruction", ["Panic"]),
    "receiptType": (None, None),
    "recipient": ("recipient", ["MessageOut"]),
    "result": (None, None),
    "sender": ("sender", ["MessageOut"]),
    "subId": ("sub_id", ["Mint", "Burn"]),
    "to": ("to", ["Call", "Transfer"]),
    "toAddress": (None, None),
    "val": ("val", ["Return", "Mint", "Burn"]),
}
_U64_LAKE = {"amount", "gas", "gasUsed", "is", "len", "param1", "param2", "ptr", "ra", "rb", "rc", "rd", "val"}
_HEX_LAKE = {"data", "id"}


def receipt_lake_columns() -> list[Column]:
    kind = F.col("receipt_type")
    cols = [
        F.col("blockTime"), F.col("block_height").alias("blockHeight"), F.col("blockVersion"),
        F.col("blockProducer"), F.col("tx_id").alias("transactionId"),
    ]
    for name, (src, kinds) in RECEIPT_LAKE_FIELDS.items():
        if name == "contractId":
            c = F.when(kind.isin("Mint", "Burn"), F.col("contract_id")).when(kind.isin(_WITH_ID), F.col("id"))
        elif name == "receiptType":
            c = lookup(kind, vocab.RECEIPT_TYPES)
        elif name == "result":
            c = F.when(kind == "ScriptResult", script_result_code("result"))
        elif name == "toAddress":
            c = F.when(kind == "TransferOut", hex_text("to"))
        else:
            c = F.when(kind.isin(kinds), F.col(src))
            if name in _U64_LAKE:
                c = wrap_u64(c)
            elif name in _HEX_LAKE:
                c = hex_text(c)
        cols.append(c.alias(name))
    return cols


RECEIPT_FEED_COLUMNS = [
    "receipt_type", "id", "to", "amount", "asset_id", "gas", "param1", "param2", "is", "val", "ptr",
    "len", "digest", "data", "ra", "rb", "rc", "rd", "reason", "instruction", "contract_id",
    "result", "gas_used", "sender", "recipient", "nonce", "sub_id",
]


def export_receipts(feed: Feed, keep_order: bool = False) -> DataFrame:
    """The 33-column sparse receipts lake table, one row per receipt of a paired status."""
    rec = feed.paired_receipts(RECEIPT_FEED_COLUMNS)
    rows = rec.join(block_context(feed), "block_height", "left")
    cols = receipt_lake_columns()
    if keep_order:
        cols = cols + [F.col("tx_index").alias("_tx_index"), F.col("receipt_index").alias("_receipt_index")]
    return rows.select(*cols)
