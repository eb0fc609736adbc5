"""Normalization and pairing rules on small built feeds with repeats, gaps and short status lists."""

from decimal import Decimal

from feedrows import BASE_ASSET, b32, block, coin_input, contract_input, make_feed, message_input, output, \
    receipt, status, tx

from utxolake.operators import export, normalize, relational


def feed_with_odd_rows(spark):
    c1, c2 = b32(1, 0x11), b32(2, 0x11)
    asset = b32(3, 0x22)
    txs = [
        tx(1, 0, "Script", inputs=[
            coin_input("CoinSigned", 50, 0, 10, asset, b32(1, 0x33)),
            contract_input(51, 1, c2), contract_input(52, 2, c1), contract_input(53, 3, c2),
            message_input("MessageCoinSigned", 4),
            message_input("MessageDataPredicate", 6, predicate=b"\x01\x02\x03", data=None),
            coin_input("CoinPredicate", 54, 5, 2**64 - 1, asset, b32(2, 0x33), predicate=b"\xaa"),
        ], outputs=[output("Coin", b32(4, 0x44), 10, asset), output("Contract", input_index=1,
                                                                      balance_root=b32(5, 1), state_root=b32(6, 1)),
                    output("ContractCreated", contract_id=c1, state_root=b32(7, 1), to=b32(9, 9))],
           script=b"\x01\x02", script_data=b"", script_gas_limit=Decimal(1000), salt=b32(1, 0x55)),
        tx(1, 1, "Mint", mint_amount=Decimal(5), mint_asset_id=BASE_ASSET),
        tx(1, 1, "Mint", mint_amount=Decimal(5), mint_asset_id=BASE_ASSET, received_s=30),
        tx(2, 0, "Create", inputs=[], salt=b32(2, 0x55), storage_slots=[{"key": b32(1, 1), "value": b32(2, 2)}]),
        tx(2, 1, "Mint"),
    ]
    sts = [status(1, 0, 10), status(1, 1, 11), status(1, 1, 11, received_s=30), status(2, 0, 12, ok=False)]
    recs = [receipt(1, 0, 0, "Call", 10, id=c1, to=c2, amount=Decimal(7), asset_id=asset),
            receipt(1, 0, 1, "ScriptResult", 10, result="GenericFailure(9)", gas_used=Decimal(3)),
            receipt(1, 0, 1, "ScriptResult", 10, result="GenericFailure(9)", gas_used=Decimal(3)),
            receipt(7, 0, 0, "Return", 99, id=c1, val=Decimal(1))]
    return make_feed(spark, blocks=[block(1), block(1, received_s=5), block(2)], transactions=txs,
                     statuses=sts, receipts=recs)


def test_pairing_cuts_to_shorter_list(spark):
    feed = feed_with_odd_rows(spark)
    rows = {(r.block_height, r.tx_index): r for r in normalize.pair_transaction_statuses(feed).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0)}
    assert rows[(1, 0)].receipt_count == 2
    assert rows[(2, 0)].receipt_count == 0


def test_inputs_normalized(spark):
    feed = feed_with_odd_rows(spark)
    rows = {r.input_index: r for r in normalize.normalize_inputs(feed).where("block_height = 1").collect()}
    assert [rows[i].type for i in range(7)] == ["coin", "contract", "contract", "contract", "message", "message", "coin"]
    assert rows[0].witness_index == 3 and rows[0].predicate_gas_used == 0 and bytes(rows[0].predicate) == b""
    assert bytes(rows[1].utxo_id) == b32(51, 0xC0) + b"\x00\x01"
    assert rows[4].witness_index == 0 and rows[4].predicate_length == 0 and bytes(rows[4].data) == b""
    assert rows[5].witness_index == 0 and rows[5].predicate_length == 3 and rows[5].predicate_gas_used == 9
    assert rows[6].witness_index == 0 and rows[6].predicate_gas_used == 77 and rows[6].amount == 2**64 - 1
    assert rows[1].owner is None and rows[4].asset_id is None


def test_input_assets_and_contracts(spark):
    feed = feed_with_odd_rows(spark)
    assets = {(r.block_height, r.tx_index): r.input_asset_ids for r in normalize.transaction_input_assets(feed).collect()}
    asset = b32(3, 0x22)
    assert [bytes(a) for a in assets[(1, 0)]] == [asset, BASE_ASSET, BASE_ASSET, asset]
    assert assets[(1, 1)] is None and assets[(2, 0)] == []
    contracts = {(r.block_height, r.tx_index): r.input_contracts
                 for r in normalize.transaction_input_contracts(feed).collect()}
    assert [bytes(c) for c in contracts[(1, 0)]] == [b32(1, 0x11), b32(2, 0x11)]
    assert contracts[(1, 1)] is None


def test_kind_gating_and_sizes(spark):
    feed = feed_with_odd_rows(spark)
    t = {r.tx_index: r for r in normalize.normalize_transactions(feed).where("block_height = 1").collect()}
    assert t[0].type == "script" and t[0].is_script and t[0].salt is None and t[0].script_gas_limit == 1000
    assert t[1].type == "mint" and t[1].mint_amount == 5
    s = {r.tx_index: r for r in normalize.transaction_sizes(feed).where("block_height = 1").collect()}
    assert s[0].inputs_count == 7 and s[0].script_length == 2 and s[0].script_data_length == 0
    assert s[1].witnesses_count == 0 and s[1].script_length is None


def test_outputs_only_own_fields(spark):
    feed = feed_with_odd_rows(spark)
    o = {r.output_index: r for r in normalize.normalize_outputs(feed).where("block_height = 1").collect()}
    assert o[0].type == "coin" and o[0].amount == 10
    assert o[1].type == "contract" and o[1].input_index == 1 and o[1].to is None
    assert o[2].type == "contract_created" and o[2].to is None and bytes(o[2].contract_id) == b32(1, 0x11)


def test_receipts_kinds_and_orphans(spark):
    feed = feed_with_odd_rows(spark)
    r = normalize.normalize_receipts(feed).collect()
    assert sorted((x.type, x.receipt_index) for x in r) == [("call", 0), ("script_result", 1)]
    lake = {x.receiptType: x for x in export.export_receipts(feed).collect()}
    assert lake["script_result"].result == 9 and lake["call"].contractId == b32(1, 0x11)
    assert lake["call"].id == "0x" + b32(1, 0x11).hex()


def test_group_inputs_arrays_never_null(spark):
    feed = feed_with_odd_rows(spark)
    g = {(r.block_height, r.tx_index): r for r in export.group_inputs_by_kind(feed).collect()}
    assert g[(1, 1)].contract == [] and g[(1, 1)].coin == [] and g[(1, 1)].input_types == []
    assert g[(1, 0)].input_types == ["coin", "contract", "contract", "contract", "message", "message", "coin"]
    assert g[(1, 0)].coin[1].amount == -1


def test_blocks_dedupe_keeps_earliest(spark):
    feed = feed_with_odd_rows(spark)
    b = {r.height: r for r in normalize.read_block_feed(feed).collect()}
    assert set(b) == {1, 2} and b[1].received_at.second == 1
    nb = {r.height: r for r in normalize.normalize_blocks(feed).collect()}
    assert nb[1].transaction_count == 2 and nb[2].transaction_count == 2


def test_transaction_tables(spark):
    feed = feed_with_odd_rows(spark)
    t = {r.cursor: r for r in relational.transactions_table(feed).collect()}
    assert set(t) == {"1-0", "1-1", "2-0"}
    assert t["1-1"].tx_pointer is None and t["1-1"].maturity is None and t["1-0"].maturity == 0
    slots = relational.transaction_storage_slot_rows(feed).collect()
    assert len(slots) == 1 and slots[0].key == "0x" + b32(1, 1).hex()
