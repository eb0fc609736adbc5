"""Every column of the relational, normalized and exported tables, over a small made-up feed with one row of each kind."""

import re
from decimal import Decimal

import pytest

from compare import norm
from feedrows import b32, block, coin_input, contract_input, event, make_feed, message_input, output, status, tx
from utxolake.operators import export, lookups, normalize, relational, utxo

JOBS = {
    "blocks_table": relational.blocks_table,
    "inputs_table": relational.inputs_table,
    "outputs_table": relational.outputs_table,
    "messages_table": relational.messages_table,
    "utxo_events": utxo.utxo_events,
    "predicate_transactions": relational.predicate_transactions,
    "predicates_table": relational.predicates_table,
    "transaction_witness_rows": relational.transaction_witness_rows,
    "transaction_storage_slot_rows": relational.transaction_storage_slot_rows,
    "transaction_proof_set_rows": relational.transaction_proof_set_rows,
    "transaction_policy_rows": relational.transaction_policy_rows,
    "transaction_input_asset_rows": relational.transaction_input_asset_rows,
    "transaction_input_contract_rows": relational.transaction_input_contract_rows,
    "transaction_mint_input_contract_rows": relational.transaction_mint_input_contract_rows,
    "transaction_mint_output_contract_rows": relational.transaction_mint_output_contract_rows,
    "transaction_policies": normalize.transaction_policies,
    "flatten_consensus": normalize.flatten_consensus,
    "extract_messages": normalize.extract_messages,
    "blocks_in_height_range": lambda feed: lookups.blocks_in_height_range(feed, 1, 2),
    "blocks_with_transactions": lambda feed: lookups.blocks_with_transactions(feed, 0, 1),
    "block_transaction_ids": lookups.block_transaction_ids,
    "transactions_of_blocks": lambda feed: lookups.transactions_of_blocks(feed, b32(1, 0xA0).hex()),
    "group_outputs_by_kind": export.group_outputs_by_kind,
    "export_blocks": export.export_blocks,
}

EXPECTED = {
    "blocks_table": [
        {'block_height': 0, 'block_da_height': 1000, 'version': 'V1', 'producer_address': 'a0.03', 'header_application_hash': '01.00', 'header_consensus_parameters_version': 1, 'header_da_height': 1000, 'header_event_inbox_root': '02.00', 'header_message_outbox_root': '03.00', 'header_message_receipt_count': 0, 'header_prev_root': '04.00', 'header_state_transition_bytecode_version': 1, 'header_time': '2026-03-01T00:00:00', 'header_transactions_count': 0, 'header_transactions_root': '05.00', 'header_version': 'V1', 'consensus_chain_config_hash': '06.01', 'consensus_coins_root': '06.02', 'consensus_type': 'genesis', 'consensus_contracts_root': '06.03', 'consensus_messages_root': '06.04', 'consensus_transactions_root': '06.05', 'block_time': '2026-03-01T00:00:00', 'block_propagation_ms': 1000},
        {'block_height': 1, 'block_da_height': 1001, 'version': 'V1', 'producer_address': 'a0.01', 'header_application_hash': '01.01', 'header_consensus_parameters_version': 1, 'header_da_height': 1001, 'header_event_inbox_root': '02.01', 'header_message_outbox_root': '03.01', 'header_message_receipt_count': 0, 'header_prev_root': '04.01', 'header_state_transition_bytecode_version': 1, 'header_time': '2026-03-01T00:01:00', 'header_transactions_count': 0, 'header_transactions_root': '05.01', 'header_version': 'V1', 'consensus_type': 'poa_consensus', 'consensus_signature': '07.070707070707070707070707070707070707070707070707070707070707070707', 'block_time': '2026-03-01T00:01:00', 'block_propagation_ms': 1000},
        {'block_height': 2, 'block_da_height': 1002, 'version': 'V1', 'producer_address': 'a0.02', 'header_application_hash': '01.02', 'header_consensus_parameters_version': 1, 'header_da_height': 1002, 'header_event_inbox_root': '02.02', 'header_message_outbox_root': '03.02', 'header_message_receipt_count': 0, 'header_prev_root': '04.02', 'header_state_transition_bytecode_version': 1, 'header_time': '2026-03-01T00:02:00', 'header_transactions_count': 0, 'header_transactions_root': '05.02', 'header_version': 'V1', 'consensus_type': 'poa_consensus', 'consensus_signature': '07.070707070707070707070707070707070707070707070707070707070707070707', 'block_time': '2026-03-01T00:02:00', 'block_propagation_ms': 1000},
    ],
    "inputs_table": [
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'input_index': 0, 'cursor': '1-0-0', 'type': 'coin', 'utxo_id': 'c0.140001', 'amount': -1, 'asset_id': '00.01', 'owner_id': '00.02', 'witness_index': 3, 'predicate_gas_used': 0, 'predicate': '0x', 'predicate_data': '0x', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'input_index': 1, 'cursor': '1-0-1', 'type': 'contract', 'utxo_id': 'c0.140002', 'balance_root': 'd1.01', 'contract_id': '00.03', 'state_root': 'd2.02', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'input_index': 2, 'cursor': '1-0-2', 'type': 'message', 'amount': 7, 'sender_address': 'e1.01', 'recipient_address': 'e2.02', 'nonce': 'e3.03', 'data': '0xff', 'data_length': 1, 'witness_index': 0, 'predicate_gas_used': 9, 'predicate': '0x0102', 'predicate_data': '0x', 'predicate_length': 2, 'predicate_data_length': 0, 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'input_index': 3, 'cursor': '1-0-3', 'type': 'coin', 'utxo_id': 'c0.150000', 'amount': 4, 'asset_id': '00.01', 'owner_id': '00.05', 'witness_index': 0, 'predicate_gas_used': 77, 'predicate': '0x09', 'predicate_data': '0x', 'block_time': '2026-03-01T00:01:00'},
    ],
    "outputs_table": [
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'output_index': 0, 'cursor': '1-0-0', 'type': 'coin', 'amount': 50, 'asset_id': '00.01', 'to_address': '00.06', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'output_index': 1, 'cursor': '1-0-1', 'type': 'contract', 'state_root': '00.08', 'balance_root': '00.07', 'input_index': 1, 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'output_index': 2, 'cursor': '1-0-2', 'type': 'change', 'amount': 3, 'asset_id': '00.01', 'to_address': '00.02', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'output_index': 3, 'cursor': '1-0-3', 'type': 'variable', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'output_index': 4, 'cursor': '1-0-4', 'type': 'contract_created', 'state_root': '00.08', 'contract_id': '00.09', 'block_time': '2026-03-01T00:01:00'},
    ],
    "messages_table": [
        {'block_height': 1, 'message_index': 0, 'cursor': '1-0', 'type': 'imported', 'sender': 'f1.09', 'recipient': 'f2.08', 'nonce': 'f3.00', 'amount': -1, 'data': '0x00', 'da_height': 7, 'block_time': '2026-03-01T00:01:00'},
        {'block_height': 2, 'message_index': 0, 'cursor': '2-0', 'type': 'consumed', 'sender': 'f1.09', 'recipient': 'f2.08', 'nonce': 'f3.00', 'amount': 5, 'data': '0x00', 'da_height': 7, 'block_time': '2026-03-01T00:02:00'},
    ],
    "utxo_events": [
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'position': 0, 'utxo_id': 'c0.0b0000', 'type': 'output_coin', 'status': 'unspent', 'asset_id': '00.01', 'amount': 50, 'to_address': '00.06', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'position': 0, 'utxo_id': 'c0.140001', 'type': 'input_coin', 'status': 'spent', 'asset_id': '00.01', 'amount': -1, 'to_address': '00.02', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'position': 1, 'utxo_id': 'c0.140002', 'type': 'input_contract', 'status': 'spent', 'contract_id': '00.03', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'position': 2, 'utxo_id': 'c0.0b0002', 'type': 'output_change', 'status': 'unspent', 'asset_id': '00.01', 'amount': 3, 'to_address': '00.02', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'position': 3, 'utxo_id': 'c0.0b0003', 'type': 'output_variable', 'status': 'unspent', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'position': 3, 'utxo_id': 'c0.150000', 'type': 'input_coin', 'status': 'spent', 'asset_id': '00.01', 'amount': 4, 'to_address': '00.05', 'block_time': '2026-03-01T00:01:00'},
    ],
    "predicate_transactions": [
        {'predicate_address': '00.05', 'tx_id': 'c0.0b', 'block_height': 1, 'tx_index': 0, 'input_index': 3, 'asset_id': '00.01', 'bytecode': '0x09', 'cursor': '1-0-3', 'block_time': '2026-03-01T00:01:00'},
    ],
    "predicates_table": [
        {'predicate_address': '00.05', 'bytecode': '0x09', 'first_block_height': 1, 'first_tx_id': 'c0.0b', 'block_time': '2026-03-01T00:01:00', 'uses': 1},
    ],
    "transaction_witness_rows": [
        {'tx_id': 'c0.0b', 'position': 0, 'block_height': 1, 'witness_data': '0x0102', 'witness_data_length': 2, 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'position': 1, 'block_height': 1, 'witness_data': '0x', 'witness_data_length': 0, 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0c', 'position': 0, 'block_height': 1, 'witness_data': '0x0102', 'witness_data_length': 2, 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0d', 'position': 0, 'block_height': 1, 'witness_data': '0x0102', 'witness_data_length': 2, 'block_time': '2026-03-01T00:01:00'},
    ],
    "transaction_storage_slot_rows": [
        {'tx_id': 'c0.0c', 'position': 0, 'block_height': 1, 'key': '00.01', 'value': '00.02', 'block_time': '2026-03-01T00:01:00'},
    ],
    "transaction_proof_set_rows": [
        {'tx_id': 'c0.0d', 'position': 0, 'block_height': 1, 'proof_hash': '00.04', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0d', 'position': 1, 'block_height': 1, 'proof_hash': '00.05', 'block_time': '2026-03-01T00:01:00'},
    ],
    "transaction_policy_rows": [
        {'tx_id': 'c0.0b', 'block_height': 1, 'tip': 1, 'max_fee': 5, 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0d', 'block_height': 1, 'maturity': 7, 'witness_limit': -1, 'block_time': '2026-03-01T00:01:00'},
    ],
    "transaction_input_asset_rows": [
        {'tx_id': 'c0.0b', 'position': 0, 'block_height': 1, 'asset_id': '00.01', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'position': 1, 'block_height': 1, 'asset_id': 'ba.ba', 'block_time': '2026-03-01T00:01:00'},
        {'tx_id': 'c0.0b', 'position': 2, 'block_height': 1, 'asset_id': '00.01', 'block_time': '2026-03-01T00:01:00'},
    ],
    "transaction_input_contract_rows": [
        {'tx_id': 'c0.0b', 'contract_id': '00.03', 'block_height': 1, 'block_time': '2026-03-01T00:01:00'},
    ],
    "transaction_mint_input_contract_rows": [
        {'tx_id': 'c0.0a', 'block_height': 0, 'balance_root': '02.01', 'contract_id': '02.03', 'state_root': '02.02', 'utxo_id': '00.090001', 'tx_pointer_height': 1, 'tx_pointer_index': 2, 'block_time': '2026-03-01T00:00:00'},
    ],
    "transaction_mint_output_contract_rows": [
        {'tx_id': 'c0.0a', 'block_height': 0, 'balance_root': '03.01', 'input_index': 0, 'state_root': '03.02', 'block_time': '2026-03-01T00:00:00'},
    ],
    "transaction_policies": [
        {'block_height': 0, 'tx_index': 0, 'id': 'c0.0a'},
        {'block_height': 1, 'tx_index': 0, 'id': 'c0.0b', 'tip': 1, 'max_fee': 5, 'effective_maturity': 0},
        {'block_height': 1, 'tx_index': 1, 'id': 'c0.0c', 'effective_maturity': 0},
        {'block_height': 1, 'tx_index': 2, 'id': 'c0.0d', 'maturity': 7, 'witness_limit': 18446744073709551615, 'effective_maturity': 7},
    ],
    "flatten_consensus": [
        {'height': 0, 'consensus_type': 'genesis', 'chain_config_hash': '06.01', 'coins_root': '06.02', 'contracts_root': '06.03', 'messages_root': '06.04', 'transactions_root': '06.05'},
        {'height': 1, 'consensus_type': 'poa_consensus', 'signature': '07.070707070707070707070707070707070707070707070707070707070707070707'},
        {'height': 2, 'consensus_type': 'poa_consensus', 'signature': '07.070707070707070707070707070707070707070707070707070707070707070707'},
    ],
    "extract_messages": [
        {'block_height': 1, 'message_index': 0, 'type': 'imported', 'sender': 'f1.09', 'recipient': 'f2.08', 'nonce': 'f3.00', 'amount': 18446744073709551615, 'data': '0x00', 'da_height': 7},
        {'block_height': 2, 'message_index': 0, 'type': 'consumed', 'sender': 'f1.09', 'recipient': 'f2.08', 'nonce': 'f3.00', 'amount': 5, 'data': '0x00', 'da_height': 7},
    ],
    "blocks_in_height_range": [
        {'height': 1, 'id': 'b0.01', 'producer': 'a0.01', 'time': 1772323260, 'transaction_count': 3},
        {'height': 2, 'id': 'b0.02', 'producer': 'a0.02', 'time': 1772323320, 'transaction_count': 0},
    ],
    "blocks_with_transactions": [
        {'height': 0, 'block_id': 'b0.00', 'tx_count': 1, 'tx_ids': ('c0.0a',), 'tx_types': ('mint',)},
        {'height': 1, 'block_id': 'b0.01', 'tx_count': 3, 'tx_ids': ('c0.0b', 'c0.0c', 'c0.0d'), 'tx_types': ('script', 'create', 'upload')},
    ],
    "block_transaction_ids": [
        {'height': 0, 'tx_ids': ('c0.0a',)},
        {'height': 1, 'tx_ids': ('c0.0b', 'c0.0c', 'c0.0d')},
        {'height': 2, 'tx_ids': ()},
    ],
    "transactions_of_blocks": [
        {'block_height': 1, 'tx_index': 0, 'tx_id': 'c0.0b', 'type': 'script'},
        {'block_height': 1, 'tx_index': 1, 'tx_id': 'c0.0c', 'type': 'create'},
        {'block_height': 1, 'tx_index': 2, 'tx_id': 'c0.0d', 'type': 'upload'},
    ],
    "group_outputs_by_kind": [
        {'block_height': 0, 'tx_index': 0, 'tx_id': 'c0.0a', 'coin': (), 'contract': (), 'change': (), 'variable': (), 'contract_created': (), 'output_types': ()},
        {'block_height': 1, 'tx_index': 0, 'tx_id': 'c0.0b', 'coin': (('00.06', 50, '00.01'),), 'contract': ((1, '00.07', '00.08'),), 'change': (('00.02', 3, '00.01'),), 'variable': ((None, None, None),), 'contract_created': (('00.09', '00.08'),), 'output_types': ('coin', 'contract', 'change', 'variable', 'contract_created')},
        {'block_height': 1, 'tx_index': 1, 'tx_id': 'c0.0c', 'coin': (), 'contract': (), 'change': (), 'variable': (), 'contract_created': (), 'output_types': ()},
        {'block_height': 1, 'tx_index': 2, 'tx_id': 'c0.0d', 'coin': (), 'contract': (), 'change': (), 'variable': (), 'contract_created': (), 'output_types': ()},
    ],
    "export_blocks": [
        {'height': 0, 'time': 1772323200, 'transactionsCount': 1, 'transactionsRoot': '05.00', 'applicationHash': '01.00', 'consensusParametersVersion': 1, 'daHeight': 1000, 'eventInboxRoot': '02.00', 'id': 'b0.00', 'messageOutboxRoot': '03.00', 'messageReceiptCount': 0, 'prevRoot': '04.00', 'stateTransitionBytecodeVersion': 1, 'version': 'V1', 'consensusType': 'Genesis', 'producer': 'a0.03'},
        {'height': 1, 'time': 1772323260, 'transactionsCount': 3, 'transactionsRoot': '05.01', 'applicationHash': '01.01', 'consensusParametersVersion': 1, 'daHeight': 1001, 'eventInboxRoot': '02.01', 'id': 'b0.01', 'messageOutboxRoot': '03.01', 'messageReceiptCount': 0, 'prevRoot': '04.01', 'stateTransitionBytecodeVersion': 1, 'version': 'V1', 'consensusType': 'PoAConsensus', 'poaConsensusDataSignature': '07.070707070707070707070707070707070707070707070707070707070707070707', 'producer': 'a0.01'},
        {'height': 2, 'time': 1772323320, 'transactionsCount': 0, 'transactionsRoot': '05.02', 'applicationHash': '01.02', 'consensusParametersVersion': 1, 'daHeight': 1002, 'eventInboxRoot': '02.02', 'id': 'b0.02', 'messageOutboxRoot': '03.02', 'messageReceiptCount': 0, 'prevRoot': '04.02', 'stateTransitionBytecodeVersion': 1, 'version': 'V1', 'consensusType': 'PoAConsensus', 'poaConsensusDataSignature': '07.070707070707070707070707070707070707070707070707070707070707070707', 'producer': 'a0.02'},
    ],
}


@pytest.fixture(scope="module")
def feed(spark):
    """Three blocks: a genesis mint, a block of all kinds of rows, and an empty one."""
    pointer = {"block_height": 1, "tx_index": 2}
    mint_in = {"utxo_id": {"tx_id": b32(9), "output_index": 1}, "balance_root": b32(1, 2), "state_root": b32(2, 2), "tx_pointer": pointer, "contract_id": b32(3, 2)}
    transactions = [
        tx(0, 0, "Mint", tx_pointer=pointer, input_contract=mint_in, output_contract={"input_index": 0, "balance_root": b32(1, 3), "state_root": b32(2, 3)}),
        tx(1, 0, inputs=[coin_input("CoinSigned", 20, 1, 2**64 - 1, b32(1), b32(2)), contract_input(20, 2, b32(3)), message_input("MessageDataPredicate", 7, predicate=b"\x01\x02", data=b"\xff"),
                         coin_input("CoinPredicate", 21, 0, 4, b32(1), b32(5), predicate=b"\x09")],
           outputs=[output("Coin", b32(6), 50, b32(1)), output("Contract", input_index=1, balance_root=b32(7), state_root=b32(8)), output("Change", b32(2), 3, b32(1)),
                    output("Variable"), output("ContractCreated", contract_id=b32(9), state_root=b32(8))], witnesses=[b"\x01\x02", b""]),
        tx(1, 1, "Create", storage_slots=[{"key": b32(1), "value": b32(2)}], policies=None),
        tx(1, 2, "Upload", proof_set=[b32(4), b32(5)], policies={"tip": None, "maturity": 7, "witness_limit": Decimal(2**64 - 1), "max_fee": None}),
    ]
    statuses = [status(0, 0, 10), status(1, 0, 11), status(1, 1, 12, ok=False), status(1, 2, 13)]
    return make_feed(spark, [block(0, producer=3, genesis=True), block(1), block(2, producer=2)], transactions * 2, statuses * 2, events=[event(1, 0, "MessageImported", 2**64 - 1), event(1, 1, "CoinCreated"), event(2, 0, "MessageConsumed")])


def shown(df, drop=("created_at", "updated_at")):
    """Rows without nulls; an id of 31 equal bytes and a last one is written as those two."""

    def short(v):
        if isinstance(v, tuple):
            return tuple(map(short, v))
        return re.sub(r"^0x(..)\1{30}(..)", r"\1.\2", v) if isinstance(v, str) else v

    return sorted(({k: short(norm(v)) for k, v in r.asDict().items() if v is not None and k not in drop} for r in df.collect()), key=str)


@pytest.mark.parametrize("name", JOBS)
def test_all_columns(feed, name):
    assert shown(JOBS[name](feed)) == EXPECTED[name]
