"""UTXO events and the folded UTXO state.

Coin and contract inputs spend a UTXO; coin, change and variable outputs create one, keyed by
the creating transaction's id and the output position. The state is a fold over the events of
each ``utxo_id``: spent wins over unspent, the earliest spend is reported, and fields come from
the creation when it is known. The fold is an ordinary ``groupBy`` with associative ``min_by``
aggregates, so Spark combines map-side before the shuffle and the same fold merges a stored
state with new events in the streaming upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.functions import vocab
from utxolake.functions.exprs import hex_text, lookup, parse_hex_param, utxo_key, utxo_struct_key, wrap_u64
from utxolake.functions.feed_sql import UTXO_EVENTS_SQL, with_feed
from utxolake.sources.feed import Feed

_OUTPUT_UTXO_TYPES = {"Coin": "output_coin", "Change": "output_change", "Variable": "output_variable"}


def utxo_event_rows(feed: Feed) -> DataFrame:
    """UTXO events with binary ids and full u64 amounts (the internal form).

    Spends and creations come from one pass over the paired transactions: each transaction's
    inputs and outputs are mapped to event structs, concatenated and exploded once.
    """
    paired = feed.paired(["inputs", "outputs"])
    null_bin = F.lit(None).cast("binary")

    def spend(x, i):
        is_contract = x["kind"] == "Contract"
        return F.struct(
            i.cast("int").alias("position"), utxo_struct_key(x["utxo_id"]).alias("utxo_id"),
            F.when(is_contract, "input_contract").otherwise("input_coin").alias("type"),
            F.lit("spent").alias("status"),
            F.when(~is_contract, x["asset_id"]).alias("asset_id"),
            F.when(~is_contract, x["amount"]).alias("amount"),
            F.when(~is_contract, x["owner"]).alias("to_address"),
            F.when(is_contract, x["contract_id"]).alias("contract_id"),
            x["kind"].isin(["Contract", *vocab.COIN_INPUTS]).alias("_keep"),
        )

    def create(x, i):
        return F.struct(
            i.cast("int").alias("position"), utxo_key(F.col("tx_id"), i).alias("utxo_id"),
            lookup(x["kind"], _OUTPUT_UTXO_TYPES).alias("type"), F.lit("unspent").alias("status"),
            x["asset_id"].alias("asset_id"), x["amount"].alias("amount"), x["to"].alias("to_address"),
            null_bin.alias("contract_id"), x["kind"].isin(list(_OUTPUT_UTXO_TYPES)).alias("_keep"),
        )

    events = F.concat(
        F.transform(F.coalesce("inputs", F.array()), spend),
        F.transform(F.coalesce("outputs", F.array()), create),
    )
    x = paired.select("tx_id", "block_height", "tx_index", F.explode(events).alias("e")).where("e._keep")
    return x.select("tx_id", "block_height", "tx_index", "e.position", "e.utxo_id", "e.type", "e.status",
                    "e.asset_id", "e.amount", "e.to_address", "e.contract_id")


def utxo_events(feed: Feed) -> DataFrame:
    """UTXO events as relational rows: hex ids, wrapped amounts and block time."""
    from utxolake.operators.relational import with_block_time

    ev = with_block_time(utxo_event_rows(feed), feed)
    return ev.select(
        hex_text("tx_id").alias("tx_id"), "block_height", "tx_index", "position",
        hex_text("utxo_id").alias("utxo_id"), "type", "status",
        hex_text("asset_id").alias("asset_id"), wrap_u64("amount").alias("amount"),
        hex_text("to_address").alias("to_address"), hex_text("contract_id").alias("contract_id"),
        "block_time",
    )


# Fields folded per utxo_id. ``c`` is the creating (unspent) event and ``s`` the earliest spend.
_FIELDS = ["type", "amount", "asset_id", "to_address", "contract_id"]


def partial_state(events: DataFrame) -> DataFrame:
    """Fold events into one partial state per utxo_id (binary ids, internal form).

    Partial states of different micro-batches can be folded again (see ``streaming.utxo_log``)
    without going back to the events.
    """
    order = F.struct("block_height", "tx_index", "position")
    fields = F.struct(*_FIELDS, F.col("tx_id"), F.col("block_height"), F.col("tx_index"), F.col("position"))
    created = F.when(F.col("status") == "unspent", fields)
    spent = F.when(F.col("status") == "spent", fields)
    return events.groupBy("utxo_id").agg(
        F.min_by(created, F.when(F.col("status") == "unspent", order)).alias("c"),
        F.min_by(spent, F.when(F.col("status") == "spent", order)).alias("s"),
    )


def state_columns() -> list[Column]:
    def pick(field: str) -> Column:
        return F.when(F.col("c").isNotNull(), F.col(f"c.{field}")).otherwise(F.col(f"s.{field}"))

    return [
        hex_text("utxo_id").alias("utxo_id"),
        F.when(F.col("s").isNotNull(), "spent").otherwise("unspent").alias("status"),
        pick("type").alias("type"),
        pick("amount").alias("amount"),
        hex_text(pick("asset_id")).alias("asset_id"),
        hex_text(pick("to_address")).alias("to_address"),
        hex_text(pick("contract_id")).alias("contract_id"),
        hex_text("c.tx_id").alias("created_tx_id"),
        F.col("c.block_height").alias("created_height"),
        hex_text("s.tx_id").alias("spent_tx_id"),
        F.col("s.block_height").alias("spent_height"),
    ]


def utxo_state(feed: Feed, as_of: int | None = None) -> DataFrame:
    """One current state per UTXO id, from the events at or below ``as_of`` (all by default)."""
    events = utxo_event_rows(feed)
    if as_of is not None:
        events = events.where(F.col("block_height") <= as_of)
    return partial_state(events).select(*state_columns())


def utxos_for_owner(feed: Feed, owner: str | bytes) -> DataFrame:
    """Unspent coins owned by an address, with their creating transaction."""
    owner_hex = "0x" + parse_hex_param(owner).hex()
    st = utxo_state(feed)
    return st.where((F.col("status") == "unspent") & (F.col("to_address") == owner_hex)).select(
        "utxo_id", "asset_id", "amount", "type", "created_tx_id", "created_height"
    )


def utxo_balances_by_owner(feed: Feed) -> DataFrame:
    """Unspent coin value per (owner, asset): a grouped sum with map-side combine, so an owner
    holding a large share of all coins is pre-aggregated before the shuffle."""
    st = utxo_state(feed)
    return (
        st.where((F.col("status") == "unspent") & F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("owner"), "asset_id")
        .agg(F.count(F.lit(1)).alias("coins"), F.sum(F.col("amount").cast("decimal(38,0)")).alias("balance"))
    )


# --------------------------------------------------------------------------- reference SQL
UTXO_STATE_SQL = with_feed(UTXO_EVENTS_SQL) + """
SELECT * FROM state
"""

UTXO_BALANCES_BY_OWNER_SQL = with_feed(UTXO_EVENTS_SQL) + """
SELECT to_address AS owner, asset_id, count(*) AS coins, CAST(sum(amount) AS DECIMAL(38,0)) AS balance
FROM state WHERE status = 'unspent' AND to_address IS NOT NULL
GROUP BY 1, 2
"""

UTXOS_FOR_OWNER_SQL = with_feed(UTXO_EVENTS_SQL) + """
SELECT utxo_id, asset_id, amount, type, created_tx_id, created_height
FROM state
WHERE status = 'unspent' AND to_address = (
  SELECT '0x' || lower(hex(o."to")) FROM (SELECT unnest(outputs) AS o FROM paired)
  WHERE o.kind IN ('Coin', 'Change', 'Variable') AND o."to" IS NOT NULL
  GROUP BY o."to" ORDER BY count(*) DESC, hex(o."to") LIMIT 1)
"""
