"""Small hand-built feed tables for tests. All ids, hashes and amounts here are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from utxolake.functions.exprs import TAI64_UNIX_OFFSET
from utxolake.schemas import FEED_SCHEMAS
from utxolake.sources.feed import Feed

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
BASE_ASSET = bytes([0xBA]) * 32


def b32(tag: int, fill: int = 0) -> bytes:
    return bytes([fill] * 31 + [tag % 256])


def block(height: int, received_s: int = 0, producer: int = 1, genesis: bool = False) -> dict:
    return {
        "height": height, "block_id": b32(height, 0xB0), "producer": b32(producer, 0xA0),
        "header": {
            "application_hash": b32(height, 1), "consensus_parameters_version": 1,
            "da_height": Decimal(1000 + height), "event_inbox_root": b32(height, 2),
            "message_outbox_root": b32(height, 3), "message_receipt_count": 0, "prev_root": b32(height, 4),
            "state_transition_bytecode_version": 1, "time": TAI64_UNIX_OFFSET + 1_772_323_200 + 60 * height,
            "transactions_count": 0, "transactions_root": b32(height, 5), "version": "V1",
        },
        "consensus": ({"type": "Genesis", "chain_config_hash": b32(1, 6), "coins_root": b32(2, 6),
                       "contracts_root": b32(3, 6), "messages_root": b32(4, 6), "transactions_root": b32(5, 6)}
                      if genesis else {"type": "PoAConsensus", "signature": bytes([7]) * 64}),
        "received_at": T0 + dt.timedelta(seconds=60 * height + 1 + received_s),
    }


def coin_input(kind: str, tx: int, idx: int, amount: int, asset: bytes, owner: bytes, **extra) -> dict:
    return {"kind": kind, "utxo_id": {"tx_id": b32(tx, 0xC0), "output_index": idx}, "owner": owner,
            "amount": Decimal(amount), "asset_id": asset, "tx_pointer": {"block_height": 1, "tx_index": 0},
            "witness_index": 3, "predicate_gas_used": Decimal(77), **extra}


def contract_input(tx: int, idx: int, contract: bytes) -> dict:
    return {"kind": "Contract", "utxo_id": {"tx_id": b32(tx, 0xC0), "output_index": idx}, "contract_id": contract,
            "balance_root": b32(1, 0xD1), "state_root": b32(2, 0xD2),
            "tx_pointer": {"block_height": 1, "tx_index": 0}}


def message_input(kind: str, amount: int, **extra) -> dict:
    return {"kind": kind, "sender": b32(1, 0xE1), "recipient": b32(2, 0xE2), "nonce": b32(3, 0xE3),
            "amount": Decimal(amount), "witness_index": 5, "predicate_gas_used": Decimal(9), **extra}


def output(kind: str, to: bytes | None = None, amount: int | None = None, asset: bytes | None = None, **extra) -> dict:
    return {"kind": kind, "to": to, "amount": None if amount is None else Decimal(amount), "asset_id": asset,
            **extra}


def tx(height: int, index: int, kind: str = "Script", inputs=None, outputs=None, received_s: int = 0, **fields) -> dict:
    row = {"block_height": height, "tx_index": index, "kind": kind, "inputs": inputs or [],
           "outputs": outputs or [], "raw_payload": bytes([height % 256, index % 256]),
           "received_at": T0 + dt.timedelta(seconds=60 * height + 1 + received_s)}
    if kind != "Mint":
        row.setdefault("witnesses", [b"\x01\x02"])
        row.setdefault("policies", {"tip": Decimal(1), "maturity": None, "witness_limit": None, "max_fee": Decimal(5)})
    row.update(fields)
    return row


def status(height: int, index: int, tx_tag: int, ok: bool = True, received_s: int = 0) -> dict:
    return {"block_height": height, "status_index": index, "tx_id": b32(tx_tag, 0xC0),
            "status": "Success" if ok else "Failed", "reason": None if ok else "Revert(0)",
            "total_gas": Decimal(100 + index), "total_fee": Decimal(10 + index),
            "received_at": T0 + dt.timedelta(seconds=60 * height + 1 + received_s)}


def receipt(height: int, status_index: int, index: int, rtype: str, tx_tag: int, **fields) -> dict:
    row = {"block_height": height, "status_index": status_index, "tx_id": b32(tx_tag, 0xC0),
           "receipt_index": index, "receipt_type": rtype,
           "received_at": T0 + dt.timedelta(seconds=60 * height + 1)}
    row.update(fields)
    return row


def event(height: int, index: int, etype: str, amount: int = 5, recipient: bytes | None = None) -> dict:
    return {"block_height": height, "event_index": index, "event_type": etype, "sender": b32(9, 0xF1),
            "recipient": recipient or b32(8, 0xF2), "nonce": b32(index, 0xF3), "amount": Decimal(amount),
            "data": b"\x00", "da_height": Decimal(7),
            "received_at": T0 + dt.timedelta(seconds=60 * height + 1)}


def make_feed(spark, blocks=(), transactions=(), statuses=(), receipts=(), events=()) -> Feed:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), FEED_SCHEMAS[name])

    config = [{"chain_id": 1, "network": "mainnet", "chain_name": "test", "base_asset_id": BASE_ASSET,
               "fee_collector_contract_id": b32(1, 0xFC), "block_gas_limit": Decimal(10**9), "genesis_time": T0}]
    return Feed.from_frames(
        spark,
        feed_blocks=frame("feed_blocks", blocks), feed_transactions=frame("feed_transactions", transactions),
        feed_statuses=frame("feed_statuses", statuses), feed_receipts=frame("feed_receipts", receipts),
        feed_events=frame("feed_events", events), chain_config=frame("chain_config", config),
    )
