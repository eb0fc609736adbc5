"""Encoding normalized receipts as wire JSON documents.

The document is assembled from per-field JSON fragments with native string functions: ids as
'0x' hex strings, u64 values as decimal strings (full value), small integers as numbers, and an
explicit null for optional data a kind carries but lacks. Only the fields of the receipt's kind
appear, under a snake_case ``type`` tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.functions.exprs import hex_text
from utxolake.operators.normalize import receipt_type
from utxolake.sources.feed import Feed

_BIN = "bin"
_U64 = "u64"
_NUM = "num"
_TEXT = "text"

# Field -> (JSON encoding, receipt kinds carrying it).
WIRE_RECEIPT_FIELDS = {
    "id": (_BIN, ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer", "TransferOut"]),
    "to": (_BIN, ["Call", "Transfer", "TransferOut"]),
    "amount": (_U64, ["Call", "Transfer", "TransferOut", "MessageOut"]),
    "asset_id": (_BIN, ["Call", "Transfer", "TransferOut"]),
    "gas": (_U64, ["Call"]),
    "param1": (_U64, ["Call"]),
    "param2": (_U64, ["Call"]),
    "pc": (_U64, ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer",
                  "TransferOut", "Mint", "Burn"]),
    "is": (_U64, ["Call", "Return", "ReturnData", "Panic", "Revert", "Log", "LogData", "Transfer",
                  "TransferOut", "Mint", "Burn"]),
    "val": (_U64, ["Return", "Mint", "Burn"]),
    "ptr": (_U64, ["ReturnData", "LogData"]),
    "len": (_U64, ["ReturnData", "LogData", "MessageOut"]),
    "digest": (_BIN, ["ReturnData", "LogData", "MessageOut"]),
    "data": (_BIN, ["ReturnData", "LogData", "MessageOut"]),
    "ra": (_U64, ["Revert", "Log", "LogData"]),
    "rb": (_U64, ["Log", "LogData"]),
    "rc": (_U64, ["Log"]),
    "rd": (_U64, ["Log"]),
    "reason": (_NUM, ["Panic"]),
    "instruction": (_NUM, ["Panic"]),
    "contract_id": (_BIN, ["Panic", "Mint", "Burn"]),
    "result": (_TEXT, ["ScriptResult"]),
    "gas_used": (_U64, ["ScriptResult"]),
    "sender": (_BIN, ["MessageOut"]),
    "recipient": (_BIN, ["MessageOut"]),
    "nonce": (_BIN, ["MessageOut"]),
    "sub_id": (_BIN, ["Mint", "Burn"]),
}


def _value(name: str, encoding: str):
    c = F.col(name)
    if encoding == _BIN:
        v = F.concat(F.lit('"'), hex_text(c), F.lit('"'))
    elif encoding == _U64:
        v = F.concat(F.lit('"'), c.cast("string"), F.lit('"'))
    elif encoding == _NUM:
        v = c.cast("string")
    else:
        escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), '"', '\\\\"')
        v = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.coalesce(v, F.lit("null"))


def encode_wire_json(feed: Feed) -> DataFrame:
    """One wire JSON document per receipt of a paired status."""
    rec = feed.paired_receipts(["receipt_type", *WIRE_RECEIPT_FIELDS])
    kind = F.col("receipt_type")
    fragments = [F.concat(F.lit('"type":"'), receipt_type(), F.lit('"'))]
    for name, (encoding, kinds) in WIRE_RECEIPT_FIELDS.items():
        fragments.append(F.when(kind.isin(kinds), F.concat(F.lit(f'"{name}":'), _value(name, encoding))))
    body = F.array_join(F.array(*fragments), ",")
    return rec.select("tx_id", "receipt_index", F.concat(F.lit("{"), body, F.lit("}")).alias("json"))
