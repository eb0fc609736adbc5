"""Exact value vectors: u64 wrapping, hex text, UTXO keys, TAI64 time, labels, batch widths, keys."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from utxolake.functions import exprs
from utxolake.operators.batching import balanced_width, object_key
from utxolake.operators.lookups import InvalidRange, check_range


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("value,expected", [
    (2**63 - 1, 2**63 - 1), (2**63, -(2**63)), (2**64 - 1, -1), (0, 0), (None, None)])
def test_wrap_u64(spark, value, expected):
    lit = F.lit(None if value is None else Decimal(value)).cast("decimal(20,0)")
    assert one(spark, exprs.wrap_u64(lit)) == expected


def test_hex_text_and_utxo_key_round_trip(spark):
    tx_id = bytes(range(32))
    key = exprs.utxo_key(F.lit(tx_id), F.lit(258))
    assert bytes(one(spark, key)) == tx_id + b"\x01\x02"
    text = one(spark, exprs.hex_text(key))
    assert text == "0x" + tx_id.hex() + "0102"
    assert one(spark, exprs.hex_text(F.lit(None).cast("binary"))) is None


def test_tai64_time(spark):
    label = F.lit(exprs.TAI64_UNIX_OFFSET + 1614556800)
    assert one(spark, exprs.block_unix_time(label)) == 1614556800
    ts = one(spark, exprs.block_timestamp(label))
    assert ts.year == 2021 and ts.month == 3 and ts.day == 1 and ts.hour == 0


@pytest.mark.parametrize("raw,code,label", [
    ("Success", 0, "success"), ("Revert", 1, "revert"), ("Panic", 2, "panic"),
    ("GenericFailure(7)", 7, "generic_failure(7)"), ("Weird", None, "unknown")])
def test_script_results(spark, raw, code, label):
    assert one(spark, exprs.script_result_code(F.lit(raw))) == code
    assert one(spark, exprs.script_result_label(F.lit(raw))) == label


@pytest.mark.parametrize("raw,expected", [
    ("Success", "success"), ("succeeded", "success"), ("Failure", "failed"), ("FAILED", "failed"),
    ("Squeezed_Out", "squeezed_out"), ("PreconfirmationFailed", "pre_confirmation_failed"), ("nope", None)])
def test_status_vocabulary(spark, raw, expected):
    assert one(spark, exprs.tx_status(F.lit(raw))) == expected


def test_balanced_batches_vectors():
    w = balanced_width(1000, 3500, 1000)
    assert w == 834
    starts = [1000 + k * w for k in range(3)]
    assert [(s, min(s + w - 1, 3500)) for s in starts] == [(1000, 1833), (1834, 2667), (2668, 3500)]
    w = balanced_width(1, 3000, 1000)
    assert [(1 + k * w, min(k * w + w, 3000)) for k in range(3)] == [(1, 1000), (1001, 2000), (2001, 3000)]


def test_invalid_range():
    with pytest.raises(InvalidRange):
        check_range(2, 1)


def test_object_keys():
    assert object_key("blocks", 1, 3600) == "v1/mainnet/blocks/0000000001-0000003600.avro"
    assert object_key("receipts", 1, 3600, pad=False) == "v1/mainnet/receipts/1-3600.avro"
    assert object_key("blocks", 1, 3600, network="staging") == "v1/devnet/blocks/0000000001-0000003600.avro"
    assert object_key("blocks", 1, 2, local=True) == "v1_mainnet_blocks_0000000001_0000000002.avro"
