"""Fixed input schemas of the landed feed.

The feed is read with these schemas rather than inferred ones, so batch and streaming reads
agree and a file with extra or missing columns cannot silently change a job's output.
"""

from __future__ import annotations

_POINTER = "struct<block_height:bigint,tx_index:int>"
_UTXO_ID = "struct<tx_id:binary,output_index:int>"

FEED_SCHEMAS: dict[str, str] = {
    "chain_config": (
        "chain_id bigint, network string, chain_name string, base_asset_id binary, "
        "fee_collector_contract_id binary, block_gas_limit decimal(20,0), genesis_time timestamp"
    ),
    "feed_blocks": (
        "height bigint, block_id binary, producer binary, "
        "header struct<application_hash:binary,consensus_parameters_version:bigint,"
        "da_height:decimal(20,0),event_inbox_root:binary,message_outbox_root:binary,"
        "message_receipt_count:bigint,prev_root:binary,state_transition_bytecode_version:bigint,"
        "time:bigint,transactions_count:int,transactions_root:binary,version:string>, "
        "consensus struct<type:string,signature:binary,chain_config_hash:binary,coins_root:binary,"
        "contracts_root:binary,messages_root:binary,transactions_root:binary>, "
        "received_at timestamp"
    ),
    "feed_transactions": (
        "block_height bigint, tx_index int, kind string, "
        f"inputs array<struct<kind:string,utxo_id:{_UTXO_ID},owner:binary,amount:decimal(20,0),"
        f"asset_id:binary,tx_pointer:{_POINTER},witness_index:int,"
        "predicate_gas_used:decimal(20,0),predicate:binary,predicate_data:binary,"
        "balance_root:binary,state_root:binary,contract_id:binary,sender:binary,recipient:binary,"
        "nonce:binary,data:binary>>, "
        "outputs array<struct<kind:string,to:binary,amount:decimal(20,0),asset_id:binary,"
        "input_index:int,balance_root:binary,state_root:binary,contract_id:binary>>, "
        "witnesses array<binary>, "
        "policies struct<tip:decimal(20,0),maturity:bigint,witness_limit:decimal(20,0),"
        "max_fee:decimal(20,0)>, "
        "script binary, script_data binary, script_gas_limit decimal(20,0), receipts_root binary, "
        "salt binary, storage_slots array<struct<key:binary,value:binary>>, bytecode_root binary, "
        "bytecode_witness_index int, proof_set array<binary>, subsection_index int, "
        "subsections_number int, blob_id binary, "
        "upgrade_purpose struct<kind:string,witness_index:int,checksum:binary,root:binary>, "
        f"input_contract struct<utxo_id:{_UTXO_ID},balance_root:binary,state_root:binary,"
        f"tx_pointer:{_POINTER},contract_id:binary>, "
        "output_contract struct<input_index:int,balance_root:binary,state_root:binary>, "
        "mint_amount decimal(20,0), mint_asset_id binary, mint_gas_price decimal(20,0), "
        f"tx_pointer {_POINTER}, raw_payload binary, received_at timestamp"
    ),
    "feed_statuses": (
        "block_height bigint, status_index int, tx_id binary, status string, reason string, "
        "total_gas decimal(20,0), total_fee decimal(20,0), received_at timestamp"
    ),
    "feed_receipts": (
        "block_height bigint, status_index int, tx_id binary, receipt_index int, "
        "receipt_type string, id binary, to binary, amount decimal(20,0), asset_id binary, "
        "gas decimal(20,0), param1 decimal(20,0), param2 decimal(20,0), pc decimal(20,0), "
        "is decimal(20,0), val decimal(20,0), ptr decimal(20,0), len decimal(20,0), "
        "digest binary, data binary, ra decimal(20,0), rb decimal(20,0), rc decimal(20,0), "
        "rd decimal(20,0), reason int, instruction bigint, contract_id binary, result string, "
        "gas_used decimal(20,0), sender binary, recipient binary, nonce binary, sub_id binary, "
        "received_at timestamp"
    ),
    "feed_events": (
        "block_height bigint, event_index int, event_type string, sender binary, "
        "recipient binary, nonce binary, amount decimal(20,0), data binary, "
        "da_height decimal(20,0), owner binary, asset_id binary, tx_id binary, failure string, "
        "received_at timestamp"
    ),
    "wire_records": (
        "seq bigint, subject string, entity string, payload string, published_at timestamp"
    ),
    "lake_files": (
        "entry bigint, object_key string, size_bytes bigint, modified_at timestamp, content string"
    ),
}

# Natural key of each feed table: rows equal on the key differ at most in received_at.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "feed_blocks": ("height",),
    "feed_transactions": ("block_height", "tx_index"),
    "feed_statuses": ("block_height", "status_index"),
    "feed_receipts": ("block_height", "status_index", "receipt_index"),
    "feed_events": ("block_height", "event_index"),
}
