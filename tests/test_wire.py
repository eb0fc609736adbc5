"""Wire-document cleaners on made-up documents covering valid, dirty and truncated values."""

import datetime as dt

import pytest

from utxolake.functions import wire

H32 = "ab" * 32

# Made-up documents for the test; none of them comes from a real chain.
DOCS = [
    (1, "receipt", f'{{"type":"Call","id":"0x{H32}","to":"{H32.upper()}","amount":"18446744073709551615",'
                   f'"gas":12,"pc":"","is":null,"data":"0x0a0","time":1614556800,"is_final":true,"label":"  é "}}'),
    (2, "utxo", f'{{"type":"INPUT_CONTRACT","status":"Spent","utxo_id":"0x{H32}0001","amount":"-5",'
                f'"block_height":"4294967296","time":"1614556800","is_final":"Bool(false)","label":""}}'),
    (3, "block", '{"consensus_type":"poa-consensus","height":"12","time":"0x40000000603c2e8a","is_final":"yes"}'),
    (4, "message", '{"type":"bogus","amount":7.5,"time":"not-a-number","block_time":null,"nonce":" 0x00 "}'),
    (5, "input", '{"type":"coin","amount":'),
    (6, "output", '[1,2]'),
    (7, "output", '{"type":"Contract-Created","owner":"0x12","data":"0x","time":"0x00000000000000"}'),
    (8, "receipt", '{"type":"Call","amount":"18446744073709551616","block_height":4294967295}'),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(seq, f"s.{seq}", entity, payload, dt.datetime(2026, 3, 1)) for seq, entity, payload in DOCS]
    df = spark.createDataFrame(rows, "seq bigint, subject string, entity string, payload string, published_at timestamp")
    return wire.parsed_records(df)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_hex(records):
    h = by_key(wire.clean_hex_columns(records), "seq", "field")
    assert h[(1, "id")].ok and h[(1, "id")].hex == "0x" + H32
    assert h[(1, "to")].ok and bytes(h[(1, "to")].value) == bytes.fromhex(H32)
    assert not h[(1, "data")].ok and h[(1, "data")].value is None
    assert h[(2, "utxo_id")].ok
    assert not h[(4, "nonce")].ok
    assert not h[(7, "owner")].ok and h[(7, "data")].ok and bytes(h[(7, "data")].value) == b""
    assert (5, "amount") not in h and (6, "id") not in h


def test_unsigned(records):
    u = by_key(wire.clean_unsigned_columns(records), "seq", "field")
    assert u[(1, "amount")].ok and u[(1, "amount")].value == 2**64 - 1 and u[(1, "amount")].signed == -1
    assert u[(1, "gas")].value == 12 and not u[(1, "pc")].ok
    assert u[(1, "is")].ok and u[(1, "is")].value == 0
    assert not u[(2, "amount")].ok and not u[(2, "block_height")].ok
    assert u[(3, "height")].value == 12
    assert not u[(4, "amount")].ok
    assert not u[(8, "amount")].ok and u[(8, "block_height")].ok


def test_enums(records):
    e = by_key(wire.clean_enum_columns(records), "seq", "field")
    assert e[(1, "type")].value == "call"
    assert e[(2, "type")].value == "input_contract" and e[(2, "status")].value == "spent"
    assert e[(3, "consensus_type")].value == "poa_consensus"
    assert not e[(4, "type")].ok and e[(4, "type")].value is None
    assert e[(7, "type")].value == "contract_created"


def test_times(records):
    t = by_key(wire.clean_time_columns(records), "seq", "field")
    for key in [(1, "time"), (2, "time"), (3, "time")]:
        assert t[key].ok and t[key].unix_seconds == 1614556800, key
    assert t[(1, "time")].ts.replace(tzinfo=None) == dt.datetime(2021, 3, 1)
    assert not t[(4, "time")].ok
    assert t[(4, "block_time")].ok and t[(4, "block_time")].unix_seconds is None
    assert not t[(7, "time")].ok


def test_flags_and_text(records):
    f = by_key(wire.clean_flag_and_text_columns(records), "seq")
    assert f[(1,)].flag is True and f[(1,)].label == "  é "
    assert f[(2,)].flag is False and f[(2,)].label is None
    assert f[(3,)].flag is None and not f[(3,)].ok


def test_decode_verdicts_and_redelivery(spark, records):
    extra = spark.createDataFrame([(9, "s.9", "receipt", DOCS[0][2], dt.datetime(2026, 3, 2))],
                                  "seq bigint, subject string, entity string, payload string, published_at timestamp")
    all_records = records.unionByName(wire.parsed_records(extra))
    d = by_key(wire.decode_wire_records(all_records), "seq")
    assert not d[(5,)].parsed and not d[(6,)].parsed and d[(5,)].error
    assert not d[(1,)].ok and "hex:data" in d[(1,)].error and "unsigned:pc" in d[(1,)].error
    assert d[(8,)].record_type == "call" and d[(8,)].amount is None and d[(8,)].block_height == 4294967295
    assert d[(9,)].redelivered and not d[(1,)].redelivered
    assert all((r.error is None) == r.ok for r in d.values())
