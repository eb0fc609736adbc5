"""Lookups by any column, entity documents and typed wire documents. All rows and documents are made up."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import norm, spark_rows
from feedrows import b32, block, coin_input, contract_input, event, make_feed, message_input, output, receipt, status, tx
from utxolake.functions import wire
from utxolake.operators import documents, find
from utxolake.plans.wire_publish import load_wire_entities


@pytest.fixture(scope="module")
def feed(spark):
    transactions, statuses, receipts = [], [], []
    for h in range(12):
        for i in range(3):
            tag = 3 * h + i
            ins = [coin_input("CoinSigned", tag, 0, 2**64 - 1, b32(1), b32(h, 5)), contract_input(tag, 1, b32(i, 6)),
                   message_input("MessageDataPredicate", 7, predicate=b"\x01\x02", data=b"\xff"), coin_input("CoinPredicate", tag, 3, 1, b32(1), None)]
            outs = [output("Coin", b32(h % 3, 5), 50, b32(1)), output("ContractCreated", contract_id=b32(9), state_root=b32(8)),
                    output("Contract", input_index=1, balance_root=b32(1), state_root=None), output("Variable"), output("Change", b32(2, 5), 3, b32(1))]
            kind = "Mint" if i == 2 else "Script"
            transactions.append(tx(h, i, kind, inputs=[] if i == 2 else ins, outputs=[] if i == 2 else outs))
            statuses.append(status(h, i, tag, ok=i != 1))
            receipts += [receipt(h, i, 0, "Call", tag, id=b32(1, 7), to=b32(h % 2, 7), amount=Decimal(2**64 - 2)), receipt(h, i, 1, "Mint", tag, contract_id=b32(1, 7), sub_id=b32(3)),
                         receipt(h, i, 10, "TransferOut", tag, id=b32(2, 7), to=b32(1, 7))]
    return make_feed(spark, [block(h, genesis=h == 0) for h in range(12)], transactions, statuses, receipts, [event(h, i, k, recipient=b32(h % 2, 4)) for h in range(4) for i, k in enumerate(("MessageImported", "MessageConsumed", "CoinCreated"))])


HEX = "0x" + b32(1, 7).hex()


@pytest.mark.parametrize("source, equals", [
    ("transactions", {"type": "script", "status": "failed"}),
    ("transactions", {"tx_id": b32(4, 0xC0).hex().upper()}),
    ("inputs", {"type": "coin", "owner_id": "0x" + b32(3, 5).hex()}),
    ("outputs", {"to_address": b32(2, 5), "amount": 3}),
    ("receipts", {"contract_id": HEX[2:].upper()}),
    ("receipts", {"from_contract_id": HEX, "amount": 2**64 - 2}),
    ("messages", {"type": "consumed", "recipient": b32(1, 4)}),
    ("utxos", {"to_address": b32(2, 5).hex(), "status": "unspent"}),
    ("receipts", {"type": "calls"}), ("receipts", {"nonce": None}),
])
def test_matches_equal_a_filter_on_the_whole_table(feed, source, equals):
    drop = ["updated_at"] if source == "messages" else []
    whole = find.SOURCES[source].table(feed).drop(*drop)
    plain = whole
    for column, value in equals.items():
        if value is None:
            plain = plain.where("false")
        elif isinstance(value, int):
            plain = plain.where(F.col(column) == (value - 2**64 if value >= 2**63 else value))
        elif column in ("type", "status"):
            plain = plain.where(F.col(column) == value)
        else:
            text = value.hex() if isinstance(value, bytes) else value.lower().removeprefix("0x")
            plain = plain.where(F.col(column) == "0x" + text)
    expected = spark_rows(plain)
    assert spark_rows(find.find_records(feed, source, equals).drop(*drop)) == expected
    assert bool(expected) == (equals not in ({"type": "calls"}, {"nonce": None}))


def test_pages_join_up(feed):
    pages, after = [], None
    while page := [r.cursor for r in find.find_records(feed, "receipts", {"contract_id": HEX}, from_height=2, after=after, limit=13).collect()]:
        pages, after = pages + page, page[-1]
    assert pages == [f"{h}-{i}-1" for h in range(2, 12) for i in range(3)]
    with pytest.raises(ValueError):
        find.find_records(feed, "receipts", {"colour": 1})
    with pytest.raises(ValueError):
        find.find_records(feed, "receipts", after="1-2")


def test_conditions_reach_the_scan(spark, data_dir):
    from utxolake.sources.feed import Feed

    landed = Feed(spark, f"{data_dir}/sf0.001")
    for source, column, pushed in [("receipts", "type", "EqualTo(receipt_type,Burn)"), ("transactions", "type", "EqualTo(kind,Blob)"), ("messages", "type", "EqualTo(event_type,MessageConsumed)")]:
        word = {"receipts": "burn", "transactions": "blob", "messages": "consumed"}[source]
        spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
        plan = find.find_records(landed, source, {column: word}, from_height=3)._jdf.queryExecution().executedPlan().toString()
        assert pushed in plan and "GreaterThanOrEqual(" in plan, source


def test_documents_decode_to_their_entities(feed):
    for entities in (documents.block_entities(feed), documents.input_entities(feed), documents.output_entities(feed)):
        kinds = {r[0] for r in entities.rows.select(entities.kind).distinct().collect()}
        assert kinds == set(entities.variants)
        for kind, dtype in entities.types().items():
            rows = entities.rows.where(entities.kind == kind).select(entities.variants[kind].alias("e"), entities.documents().alias("json"))
            back = rows.select("e", documents.from_document("json", dtype).alias("d"))
            assert back.count() == back.where(F.col("e").eqNullSafe(F.col("d"))).count() > 0, kind


def test_document_text(feed):
    found = {(r.entity, r.block_height, r.tx_index, r.item_index): json.loads(r.json) for r in documents.encode_entity_documents(feed).collect()}
    assert len(found) == 12 + 24 * 9
    assert found["input", 1, 0, 0] == {
        "type": "Coin", "utxo_id": {"tx_id": "0x" + b32(3, 0xC0).hex(), "output_index": 0}, "owner": "0x" + b32(1, 5).hex(), "amount": str(2**64 - 1),
        "asset_id": "0x" + b32(1).hex(), "witness_index": 3, "predicate_gas_used": "0", "predicate": "0x", "predicate_data": "0x", "tx_pointer": {"block_height": "1", "tx_index": 0}}
    assert found["output", 1, 0, 3] == {"type": "Variable", "to": None, "amount": None, "asset_id": None}
    genesis, other = found["block", 0, None, None], found["block", 1, None, None]
    assert genesis["consensus"]["type"] == "Genesis" and "signature" not in genesis["consensus"] and len(genesis["consensus"]) == 6
    assert other["consensus"] == {"type": "PoAConsensus", "signature": "0x" + "07" * 64} and len(other["header"]) == 14
    assert (other["height"], other["transaction_count"], other["header"]["da_height"], other["header"]["time"]) == ("1", 3, "1001", 1772323260)


def test_typed_documents(spark, scratch):
    h = "ab" * 32
    payloads = [
        ("Receipt", f'{{"type":"CALL","id":"0x{h}","amount":5,"amount":"6","gas":10000000000000000000,"receipt_index":3,"block_height":null}}'),
        ("block", '{"consensus_type":"PoA_Consensus","height":"4294967295","time":"1614556800","version":"V1","transactions_count":2.5,"is_final":"Bool(true)"}'),
        ("block", '{"consensus_type":"proof","time":"soon","is_final":"maybe","height":10000000000000000000.0,"id":"0x1"}'),
        ("input", '{"type":"coin","label":" ü ","witness_index":99999999999}'), ("utxo", '{"type":'), ("output", "[1]"), ("other", '{"label":""}'),
    ]
    rows = [(k, "s", e, p, None) for k, (e, p) in enumerate(payloads + [("INPUT", payloads[3][1]), ("utxo", payloads[4][1])])]
    records = spark.createDataFrame(rows[::-1], "seq bigint, subject string, entity string, payload string, published_at timestamp").repartition(3)
    found = {r.seq: r.asDict() for r in load_wire_entities(records, scratch).collect()}
    short = {k: {c: norm(v) for c, v in r.items() if v is not None and c != "seq"} for k, r in found.items()}
    assert short == {
        0: {"entity": "receipt", "type": "call", "id": "0x" + h, "amount": 6, "gas": 10**19, "receipt_index": 3, "block_height": 0, "faults": ()},
        1: {"entity": "block", "consensus_type": "poa_consensus", "height": 2**32 - 1, "time": norm(found[1]["time"]), "version": "V1", "is_final": True, "faults": ()},
        2: {"entity": "block", "faults": ("consensus_type", "height", "id", "is_final", "time")},
        3: {"entity": "input", "type": "coin", "label": " ü ", "faults": ()}, 6: {"entity": "other", "faults": ()}}
    table = lambda name: {r.seq for r in spark.read.parquet(f"{scratch}/{name}").collect()}
    assert table("quarantine") == {2, 4, 5, 6}
    assert {e: table(e) for e in wire.ENTITY_FIELDS} == {"receipt": {0}, "block": {1}, "input": {3}, "utxo": set(), "message": set(), "output": set()}
