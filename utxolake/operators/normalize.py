"""Raw feed -> domain records.

Each job is a projection over the distinct, paired feed rows: no shuffle beyond the one that
partitions the feed by block height. Nested lists are exploded with their positions before the
per-kind projection, so the projections themselves are flat, codegen-friendly ``CASE`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.functions import vocab
from utxolake.functions.exprs import (
    empty_bytes,
    block_unix_time,
    block_version,
    consensus_type,
    count_or_zero,
    lookup,
    tx_status,
    tx_type,
    utxo_struct_key,
)
from utxolake.sources.feed import Feed


# --------------------------------------------------------------------------- blocks
def block_tx_counts(feed: Feed) -> DataFrame:
    """height -> number of distinct transaction positions landed for the block."""
    return (
        feed.transactions(["block_height", "tx_index"])
        .groupBy("block_height")
        .agg(F.count(F.lit(1)).alias("tx_positions"))
        .withColumnRenamed("block_height", "height")
    )


def normalize_blocks(feed: Feed) -> DataFrame:
    """One domain block per distinct height; the transaction count is what landed, not the
    header's claim, which is kept as ``header_transactions_count``."""
    blocks = feed.blocks(["block_id", "producer", "header", "consensus"])
    return blocks.join(block_tx_counts(feed), "height", "left").select(
        "height",
        F.col("block_id").alias("id"),
        "producer",
        block_version("header.version").alias("version"),
        block_unix_time("header.time").alias("time"),
        F.coalesce("tx_positions", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.col("header.transactions_count").alias("header_transactions_count"),
        consensus_type("consensus.type").alias("consensus_type"),
    )


def flatten_consensus(feed: Feed) -> DataFrame:
    """Consensus as a type, the five genesis hashes (genesis only) and the PoA signature."""
    blocks = feed.blocks(["consensus"])
    kind = consensus_type("consensus.type")
    genesis = kind == "genesis"
    hashes = ["chain_config_hash", "coins_root", "contracts_root", "messages_root", "transactions_root"]
    return blocks.select(
        "height",
        kind.alias("consensus_type"),
        *[F.when(genesis, F.col(f"consensus.{h}")).alias(h) for h in hashes],
        F.when(kind == "poa_consensus", F.col("consensus.signature")).alias("signature"),
    )


# --------------------------------------------------------------------------- transactions
_KIND_GATED = {
    "script_gas_limit": "Script",
    "receipts_root": "Script",
    "salt": "Create",
    "mint_amount": "Mint",
    "mint_asset_id": "Mint",
    "mint_gas_price": "Mint",
    "bytecode_root": "Upload",
    "subsection_index": "Upload",
    "subsections_number": "Upload",
    "blob_id": "Blob",
}


def kind_flags() -> list:
    return [(F.col("kind") == k.capitalize()).alias(f"is_{k}") for k in
            ["script", "create", "mint", "upgrade", "upload", "blob"]]


def normalize_transactions(feed: Feed) -> DataFrame:
    """One wide domain transaction per paired transaction; kind-gated fields are null for every
    other kind, whatever the raw row holds."""
    paired = feed.paired(["kind", *_KIND_GATED])
    return paired.select(
        "block_height",
        "tx_index",
        F.col("tx_id").alias("id"),
        tx_type("kind").alias("type"),
        tx_status("status").alias("status"),
        *kind_flags(),
        *[F.when(F.col("kind") == k, F.col(c)).alias(c) for c, k in _KIND_GATED.items()],
    )


def size_columns() -> list:
    is_script = F.col("kind") == "Script"
    return [
        count_or_zero("inputs").cast("bigint").alias("inputs_count"),
        count_or_zero("outputs").cast("bigint").alias("outputs_count"),
        count_or_zero("witnesses").cast("bigint").alias("witnesses_count"),
        count_or_zero("storage_slots").cast("bigint").alias("storage_slots_count"),
        count_or_zero("proof_set").cast("bigint").alias("proof_set_count"),
        F.when(is_script, F.octet_length("script")).cast("bigint").alias("script_length"),
        F.when(is_script, F.octet_length("script_data")).cast("bigint").alias("script_data_length"),
    ]


def transaction_sizes(feed: Feed) -> DataFrame:
    paired = feed.paired(
        ["kind", "inputs", "outputs", "witnesses", "storage_slots", "proof_set", "script", "script_data"]
    )
    return paired.select("block_height", "tx_index", F.col("tx_id").alias("id"), *size_columns())


def input_asset_ids(base_asset_id: bytes):
    """Assets spent by a transaction's inputs, in order with repeats: a coin's own asset, the
    base asset for a message, nothing for a contract; null for mint."""
    coin, message = vocab.COIN_INPUTS, vocab.MESSAGE_INPUTS
    spending = F.filter("inputs", lambda x: x["kind"].isin(coin + message))
    ids = F.transform(
        spending, lambda x: F.when(x["kind"].isin(coin), x["asset_id"]).otherwise(F.lit(base_asset_id))
    )
    return F.when(F.col("kind") != "Mint", ids)


def input_contract_ids():
    """Distinct contract ids of the Contract inputs, sorted by unsigned byte order; null for mint."""
    ids = F.transform(F.filter("inputs", lambda x: x["kind"] == "Contract"), lambda x: x["contract_id"])
    return F.when(F.col("kind") != "Mint", F.array_sort(F.array_distinct(ids)))


def transaction_input_assets(feed: Feed) -> DataFrame:
    base = feed.base_asset_id
    paired = feed.paired(["kind", "inputs"])
    return paired.select(
        "block_height", "tx_index", F.col("tx_id").alias("id"),
        input_asset_ids(base).alias("input_asset_ids"),
    )


def transaction_input_contracts(feed: Feed) -> DataFrame:
    paired = feed.paired(["kind", "inputs"])
    return paired.select(
        "block_height", "tx_index", F.col("tx_id").alias("id"),
        input_contract_ids().alias("input_contracts"),
    )


def policy_columns() -> list:
    not_mint = F.col("kind") != "Mint"
    maturity = F.pmod(F.col("policies.maturity"), F.lit(2**32))
    return [
        F.when(not_mint, F.col("policies.tip")).alias("tip"),
        F.when(not_mint, maturity).alias("maturity"),
        F.when(not_mint, F.col("policies.witness_limit")).alias("witness_limit"),
        F.when(not_mint, F.col("policies.max_fee")).alias("max_fee"),
        F.when(not_mint, F.coalesce(maturity, F.lit(0).cast("bigint"))).alias("effective_maturity"),
    ]


def transaction_policies(feed: Feed) -> DataFrame:
    paired = feed.paired(["kind", "policies"])
    return paired.select("block_height", "tx_index", F.col("tx_id").alias("id"), *policy_columns())


def normalize_statuses(feed: Feed) -> DataFrame:
    """Executor, execution and client status spellings -> one six-value vocabulary."""
    st = feed.statuses(["tx_id", "status", "total_gas", "total_fee"])
    status = tx_status("status")
    return st.select(
        "block_height", "status_index", "tx_id", status.alias("status"),
        status.isNotNull().alias("ok"), "total_gas", "total_fee",
    )


def pair_transaction_statuses(feed: Feed) -> DataFrame:
    """Positional pairing of each block's transactions and statuses, cut to the shorter list,
    with the number of distinct receipts landed for the status."""
    paired = feed.paired(["kind"], ["tx_id", "status"])
    counts = (
        feed.receipts(["block_height", "status_index", "receipt_index"])
        .groupBy("block_height", "status_index")
        .agg(F.count(F.lit(1)).alias("receipt_count"))
        .withColumnRenamed("status_index", "tx_index")
    )
    return paired.join(counts, ["block_height", "tx_index"], "left").select(
        "block_height", "tx_index", "tx_id", "kind", "status",
        F.coalesce("receipt_count", F.lit(0)).cast("bigint").alias("receipt_count"),
    )


# --------------------------------------------------------------------------- inputs / outputs
def exploded_inputs(feed: Feed, extra: list[str] | None = None) -> DataFrame:
    """One row per input of a paired transaction: block_height, tx_index, tx_id, input_index, i."""
    paired = feed.paired(["inputs", *(extra or [])])
    return paired.select(
        "block_height", "tx_index", "tx_id", *(extra or []),
        F.posexplode("inputs").alias("input_index", "i"),
    )


def input_fields(i) -> dict:
    """Normalized input fields of a raw input struct (a column or an array-lambda variable)."""
    base = F.col(i) if isinstance(i, str) else i

    def f(name):
        return base[name]

    kind = f("kind")
    is_contract = kind == "Contract"
    is_coin = kind.isin(vocab.COIN_INPUTS)
    is_message = kind.isin(vocab.MESSAGE_INPUTS)
    is_signed = kind.isin(vocab.SIGNED_INPUTS)
    coin_or_message = is_coin | is_message
    predicate = F.coalesce(f("predicate"), empty_bytes())
    predicate_data = F.coalesce(f("predicate_data"), empty_bytes())
    return {
        "type": lookup(kind, vocab.INPUT_KINDS),
        "utxo_id": F.when(is_coin | is_contract, utxo_struct_key(f("utxo_id"))),
        "owner": F.when(is_coin, f("owner")),
        "amount": F.when(coin_or_message, f("amount")),
        "asset_id": F.when(is_coin, f("asset_id")),
        "witness_index": F.when(kind.isin("CoinSigned", "MessageDataSigned"), f("witness_index"))
        .when(coin_or_message, F.lit(0)),
        "predicate_gas_used": F.when(is_signed, F.lit(0).cast("decimal(20,0)"))
        .when(coin_or_message, f("predicate_gas_used")),
        "predicate": F.when(coin_or_message, predicate),
        "predicate_data": F.when(coin_or_message, predicate_data),
        "predicate_length": F.when(is_message & is_signed, F.lit(0).cast("bigint"))
        .when(is_message, F.octet_length(predicate).cast("bigint")),
        "predicate_data_length": F.when(is_message & is_signed, F.lit(0).cast("bigint"))
        .when(is_message, F.octet_length(predicate_data).cast("bigint")),
        "contract_id": F.when(is_contract, f("contract_id")),
        "balance_root": F.when(is_contract, f("balance_root")),
        "state_root": F.when(is_contract, f("state_root")),
        "sender": F.when(is_message, f("sender")),
        "recipient": F.when(is_message, f("recipient")),
        "nonce": F.when(is_message, f("nonce")),
        "data": F.when(is_message, F.coalesce(f("data"), empty_bytes())),
        "tx_pointer": F.when(is_coin | is_contract, f("tx_pointer")),
    }


def input_columns(i: str = "i", drop: tuple = ("tx_pointer",)) -> list:
    return [c.alias(n) for n, c in input_fields(i).items() if n not in drop]


def normalize_inputs(feed: Feed) -> DataFrame:
    """Seven raw input kinds -> contract, coin and message inputs with normalized fields."""
    x = exploded_inputs(feed)
    return x.select("block_height", "tx_index", "input_index", "tx_id", *input_columns("i"))


def exploded_outputs(feed: Feed, extra: list[str] | None = None) -> DataFrame:
    paired = feed.paired(["outputs", *(extra or [])])
    return paired.select(
        "block_height", "tx_index", "tx_id", *(extra or []),
        F.posexplode("outputs").alias("output_index", "o"),
    )


def output_fields(o) -> dict:
    """Normalized output fields of a raw output struct (a column or an array-lambda variable)."""
    base = F.col(o) if isinstance(o, str) else o

    def f(name):
        return base[name]

    kind = f("kind")
    coinlike = kind.isin("Coin", "Change", "Variable")
    is_contract = kind == "Contract"
    created = kind == "ContractCreated"
    return {
        "type": lookup(kind, vocab.OUTPUT_TYPES),
        "to": F.when(coinlike, f("to")),
        "amount": F.when(coinlike, f("amount")),
        "asset_id": F.when(coinlike, f("asset_id")),
        "input_index": F.when(is_contract, f("input_index")),
        "balance_root": F.when(is_contract, f("balance_root")),
        "state_root": F.when(is_contract | created, f("state_root")),
        "contract_id": F.when(created, f("contract_id")),
    }


def output_columns(o: str = "o") -> list:
    return [c.alias(n) for n, c in output_fields(o).items()]


def normalize_outputs(feed: Feed) -> DataFrame:
    x = exploded_outputs(feed)
    return x.select("block_height", "tx_index", "output_index", "tx_id", *output_columns("o"))


# --------------------------------------------------------------------------- receipts
RECEIPT_FIELD_KINDS = {
    "id": ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer", "TransferOut"],
    "to": ["Call", "Transfer", "TransferOut"],
    "amount": ["Call", "Transfer", "TransferOut", "MessageOut"],
    "asset_id": ["Call", "Transfer", "TransferOut"],
    "val": ["Return", "Mint", "Burn"],
    "contract_id": ["Mint", "Burn", "Panic"],
    "reason": ["Panic"],
    "instruction": ["Panic"],
    "result": ["ScriptResult"],
    "gas_used": ["ScriptResult"],
    "data": ["ReturnData", "LogData", "MessageOut"],
}

RECEIPT_RAW_COLUMNS = [
    "receipt_type", "id", "to", "amount", "asset_id", "gas", "param1", "param2", "pc", "is", "val",
    "ptr", "len", "digest", "data", "ra", "rb", "rc", "rd", "reason", "instruction", "contract_id",
    "result", "gas_used", "sender", "recipient", "nonce", "sub_id",
]


def receipt_type(c: str = "receipt_type"):
    return lookup(c, vocab.RECEIPT_TYPES)


def normalize_receipts(feed: Feed) -> DataFrame:
    """Thirteen snake_case receipt kinds, each carrying only its own fields."""
    rec = feed.paired_receipts(["receipt_type", *RECEIPT_FIELD_KINDS])
    kind = F.col("receipt_type")
    return rec.select(
        "block_height", "tx_index", "receipt_index", "tx_id",
        receipt_type().alias("type"),
        *[F.when(kind.isin(kinds), F.col(c)).alias(c) for c, kinds in RECEIPT_FIELD_KINDS.items()],
    )


# --------------------------------------------------------------------------- messages
MESSAGE_EVENTS = {"MessageImported": "imported", "MessageConsumed": "consumed"}


def extract_messages(feed: Feed) -> DataFrame:
    """Bridge message imported / consumed events; other executor events are dropped."""
    ev = feed.events(["event_type", "sender", "recipient", "nonce", "amount", "data", "da_height"])
    return ev.where(F.col("event_type").isin(list(MESSAGE_EVENTS))).select(
        "block_height",
        F.col("event_index").alias("message_index"),
        lookup("event_type", MESSAGE_EVENTS).alias("type"),
        "sender", "recipient", "nonce", "amount", "data", "da_height",
    )


# --------------------------------------------------------------------------- block feed
def block_feed_columns() -> list:
    return [
        "height", "block_id", "producer",
        block_unix_time("header.time").alias("time"),
        F.col("header.da_height").alias("da_height"),
        F.col("header.transactions_count").alias("transactions_count"),
        F.col("header.version").alias("version"),
        F.col("consensus.type").alias("consensus_type"),
        "received_at",
    ]


def read_block_feed(feed: Feed, after_height: int = -1) -> DataFrame:
    """One typed row per distinct block above ``after_height`` (exclusive; the default reads the
    genesis block at 0), with its earliest delivery time. Missing heights stay missing."""
    raw = feed.raw("feed_blocks").where(F.col("height") > after_height)
    blocks = feed.with_frames(feed_blocks=raw).blocks(["block_id", "producer", "header", "consensus"])
    return blocks.select(*block_feed_columns())


def read_block_feed_stream(spark, root: str, after_height: int = -1) -> DataFrame:
    """The same rows as :func:`read_block_feed`, as a streaming aggregation over landed block
    files: the height filter is applied at the source, and each height keeps its earliest
    delivery. Run it in update or complete mode; the final result equals the batch read."""
    from utxolake.sources.feed import read_stream

    s = read_stream(spark, root, "feed_blocks").where(F.col("height") > after_height)
    kept = s.groupBy("height").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct("block_id", "producer", "header", "consensus"), "received_at").alias("_kept"),
    )
    return kept.select("height", "received_at", "_kept.*").select(*block_feed_columns())
