"""Each job with a reference SQL statement gives the same multiset of rows as DuckDB running it
over the same tables, on the smallest scale and on the copy with nulls and repeated keys."""

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from utxolake import jobs
from utxolake.functions import wire
from utxolake.operators import analytics, batching, integrity, lookups, utxo
from utxolake.streaming import admission

CASES = {
    "receipt_kind_summary": (jobs.receipt_kind_summary, analytics.RECEIPT_KIND_SUMMARY_SQL),
    "contract_call_activity": (jobs.contract_call_activity, analytics.CONTRACT_CALL_ACTIVITY_SQL),
    "top_contracts_by_calls": (jobs.top_contracts_by_calls, analytics.TOP_CONTRACTS_BY_CALLS_SQL),
    "bridge_message_flow_daily": (jobs.bridge_message_flow_daily, analytics.BRIDGE_MESSAGE_FLOW_DAILY_SQL),
    "producer_block_counts": (jobs.producer_block_counts, analytics.PRODUCER_BLOCK_COUNTS_SQL),
    "gas_used_per_block": (jobs.gas_used_per_block, analytics.GAS_USED_PER_BLOCK_SQL),
    "asset_transfer_volume_daily": (jobs.asset_transfer_volume_daily, analytics.ASSET_TRANSFER_VOLUME_DAILY_SQL),
    "block_interval_stats": (jobs.block_interval_stats, analytics.BLOCK_INTERVAL_STATS_SQL),
    "failed_transaction_reasons": (jobs.failed_transaction_reasons, analytics.FAILED_TRANSACTION_REASONS_SQL),
    "utxo_state": (jobs.utxo_state, utxo.UTXO_STATE_SQL),
    "utxo_balances_by_owner": (jobs.utxo_balances_by_owner, utxo.UTXO_BALANCES_BY_OWNER_SQL),
    "utxos_for_owner": (jobs.utxos_for_owner, utxo.UTXOS_FOR_OWNER_SQL),
    "batch_manifest": (jobs.batch_manifest, batching.BATCH_MANIFEST_SQL),
    "assign_balanced_batches": (jobs.assign_balanced_batches, batching.ASSIGN_BALANCED_BATCHES_SQL),
    "find_height_gaps": (jobs.find_height_gaps, batching.FIND_HEIGHT_GAPS_SQL),
    "last_block_height": (jobs.last_block_height, lookups.LAST_BLOCK_HEIGHT_SQL),
    "messages_for_recipient": (jobs.messages_for_recipient, lookups.MESSAGES_FOR_RECIPIENT_SQL),
    "receipts_for_contract": (jobs.receipts_for_contract, lookups.RECEIPTS_FOR_CONTRACT_SQL),
    "check_integrity": (jobs.check_integrity, integrity.CHECK_INTEGRITY_SQL),
    "tumble_by_height": (jobs.tumble_by_height, admission.TUMBLE_BY_HEIGHT_SQL),
    "clean_enum_columns": (jobs.clean_enum_columns, wire.CLEAN_ENUM_COLUMNS_SQL),
    "clean_flag_and_text_columns": (jobs.clean_flag_and_text_columns, wire.CLEAN_FLAG_AND_TEXT_COLUMNS_SQL),
    "clean_unsigned_columns": (jobs.clean_unsigned_columns, wire.CLEAN_UNSIGNED_COLUMNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    job, sql = CASES[name]
    got = spark_rows(job(spark, root))
    want = duckdb_rows(root, sql)
    assert got == want, diff(got, want)
