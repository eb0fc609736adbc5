"""Runnable jobs: each takes a Spark session and the folder holding the feed tables, and runs one
job over the whole tables with its standard parameters.

Parameters that name a key (a contract, an owner, a producer, a recipient) or a range (heights,
times) are derived from the tables by Spark with deterministic tie-breaks, so every job's work
grows with the data it is given. Jobs that write files put them in a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.functions import wire as wire_fns
from utxolake.functions.exprs import block_timestamp
from utxolake.operators import analytics as an
from utxolake.operators import batching as bt
from utxolake.operators import conversions as cv
from utxolake.operators import export as ex
from utxolake.operators import documents as dc
from utxolake.operators import find as fd
from utxolake.operators import holders as hd
from utxolake.operators import integrity as ig
from utxolake.operators import lake_audit as la
from utxolake.operators import lookups as lk
from utxolake.operators import normalize as nm
from utxolake.operators import relational as rl
from utxolake.operators import utxo as ux
from utxolake.plans import backfill as bf
from utxolake.plans import model as md
from utxolake.plans import wire_publish as wp
from utxolake.session import run_dir
from utxolake.sources.feed import Feed, read_table
from utxolake.streaming import admission as ad
from utxolake.streaming import lake_stream as ls
from utxolake.streaming import upserts as up
from utxolake.streaming import utxo_log as ul

BATCH = bt.DEFAULT_BATCH_SIZE
MAX_BYTES = bt.DEFAULT_MAX_BYTES


def _feed(spark: SparkSession, root: str) -> Feed:
    return Feed(spark, root)


# --------------------------------------------------------------------------- derived parameters
def height_bounds(feed: Feed) -> tuple[int, int]:
    """Lowest and highest stored block height."""
    row = feed.raw("feed_blocks").agg(F.min("height"), F.max("height")).first()
    return (int(row[0]), int(row[1])) if row[0] is not None else (0, 0)


def time_bounds(feed: Feed):
    """Earliest and latest block time."""
    t = block_timestamp("header.time")
    row = feed.raw("feed_blocks").agg(F.min(t), F.max(t)).first()
    return row[0], row[1]


def _top_key(df: DataFrame, col: str) -> bytes:
    """The most frequent non-null value of a binary column; ties go to the smallest value."""
    row = (
        df.where(F.col(col).isNotNull()).groupBy(col).count()
        .orderBy(F.desc("count"), F.asc(F.hex(col))).limit(1).collect()
    )
    return bytes(row[0][col]) if row else b""


def busiest_call_target(feed: Feed) -> bytes:
    """The contract called most often (the distinct call receipts' ``to``)."""
    rec = feed.receipts(["receipt_type", "to"]).where(F.col("receipt_type") == "Call")
    return _top_key(rec, "to")


def busiest_producer(feed: Feed) -> bytes:
    return _top_key(feed.blocks(["producer"]), "producer")


def busiest_coin_owner(feed: Feed) -> bytes:
    """The address receiving the most coin, change and variable outputs."""
    outs = nm.exploded_outputs(feed).where(F.col("o.kind").isin("Coin", "Change", "Variable"))
    return _top_key(outs.select(F.col("o.to").alias("to")), "to")


def busiest_message_recipient(feed: Feed) -> bytes:
    return _top_key(nm.extract_messages(feed), "recipient")


def first_cursor(feed: Feed, rank: int = 50) -> str:
    """A cursor inside the receipt order: the ``rank``-th lowest (block_height, tx_index,
    receipt_index) of the paired receipts."""
    rec = feed.paired_receipts([])
    row = rec.orderBy("block_height", "tx_index", "receipt_index").limit(rank).orderBy(
        F.desc("block_height"), F.desc("tx_index"), F.desc("receipt_index")).first()
    return f"{row['block_height']}-{row['tx_index']}-{row['receipt_index']}" if row else "0-0-0"


# --------------------------------------------------------------------------- domain records
def read_block_feed(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return nm.read_block_feed(feed, after_height=-1)


def normalize_blocks(spark, root):
    return nm.normalize_blocks(_feed(spark, root))


def flatten_consensus(spark, root):
    return nm.flatten_consensus(_feed(spark, root))


def normalize_transactions(spark, root):
    return nm.normalize_transactions(_feed(spark, root))


def transaction_sizes(spark, root):
    return nm.transaction_sizes(_feed(spark, root))


def transaction_input_assets(spark, root):
    return nm.transaction_input_assets(_feed(spark, root))


def transaction_input_contracts(spark, root):
    return nm.transaction_input_contracts(_feed(spark, root))


def transaction_policies(spark, root):
    return nm.transaction_policies(_feed(spark, root))


def normalize_statuses(spark, root):
    return nm.normalize_statuses(_feed(spark, root))


def pair_transaction_statuses(spark, root):
    return nm.pair_transaction_statuses(_feed(spark, root))


def normalize_inputs(spark, root):
    return nm.normalize_inputs(_feed(spark, root))


def normalize_outputs(spark, root):
    return nm.normalize_outputs(_feed(spark, root))


def normalize_receipts(spark, root):
    return nm.normalize_receipts(_feed(spark, root))


def extract_messages(spark, root):
    return nm.extract_messages(_feed(spark, root))


# --------------------------------------------------------------------------- lake projections
def export_blocks(spark, root):
    return ex.export_blocks(_feed(spark, root))


def export_block_headers(spark, root):
    return ex.export_block_headers(_feed(spark, root))


def export_transactions(spark, root):
    return ex.export_transactions(_feed(spark, root))


def export_receipts(spark, root):
    return ex.export_receipts(_feed(spark, root))


def group_inputs_by_kind(spark, root):
    return ex.group_inputs_by_kind(_feed(spark, root))


def group_outputs_by_kind(spark, root):
    return ex.group_outputs_by_kind(_feed(spark, root))


# --------------------------------------------------------------------------- relational model
def blocks_table(spark, root):
    return rl.blocks_table(_feed(spark, root))


def transactions_table(spark, root):
    return rl.transactions_table(_feed(spark, root))


def transaction_witness_rows(spark, root):
    return rl.transaction_witness_rows(_feed(spark, root))


def transaction_storage_slot_rows(spark, root):
    return rl.transaction_storage_slot_rows(_feed(spark, root))


def transaction_proof_set_rows(spark, root):
    return rl.transaction_proof_set_rows(_feed(spark, root))


def transaction_policy_rows(spark, root):
    return rl.transaction_policy_rows(_feed(spark, root))


def transaction_input_asset_rows(spark, root):
    return rl.transaction_input_asset_rows(_feed(spark, root))


def transaction_input_contract_rows(spark, root):
    return rl.transaction_input_contract_rows(_feed(spark, root))


def transaction_mint_input_contract_rows(spark, root):
    return rl.transaction_mint_input_contract_rows(_feed(spark, root))


def transaction_mint_output_contract_rows(spark, root):
    return rl.transaction_mint_output_contract_rows(_feed(spark, root))


def inputs_table(spark, root):
    return rl.inputs_table(_feed(spark, root))


def outputs_table(spark, root):
    return rl.outputs_table(_feed(spark, root))


def receipts_table(spark, root):
    return rl.receipts_table(_feed(spark, root))


def predicate_transactions(spark, root):
    return rl.predicate_transactions(_feed(spark, root))


def predicates_table(spark, root):
    return rl.predicates_table(_feed(spark, root))


def messages_table(spark, root):
    return rl.messages_table(_feed(spark, root))


def utxo_events(spark, root):
    return ux.utxo_events(_feed(spark, root))


def utxo_state(spark, root):
    return ux.utxo_state(_feed(spark, root))


def utxo_state_as_of(spark, root):
    """UTXO state as of the middle stored height."""
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return ux.utxo_state(feed, as_of=(lo + hi) // 2)


def build_relational_model(spark, root):
    return md.build_relational_model(_feed(spark, root), run_dir(spark, "relational_model"))


# --------------------------------------------------------------------------- lookups
def blocks_in_height_range(spark, root):
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return lk.blocks_in_height_range(feed, lo, hi)


def receipts_for_contract(spark, root):
    feed = _feed(spark, root)
    return lk.receipts_for_contract(feed, busiest_call_target(feed))


def utxos_for_owner(spark, root):
    feed = _feed(spark, root)
    return ux.utxos_for_owner(feed, busiest_coin_owner(feed))


def messages_for_recipient(spark, root):
    feed = _feed(spark, root)
    return lk.messages_for_recipient(feed, busiest_message_recipient(feed))


def blocks_between_times(spark, root):
    feed = _feed(spark, root)
    t1, t2 = time_bounds(feed)
    return lk.blocks_between_times(feed, "between", t1, t2)


def transactions_in_recent_days(spark, root):
    feed = _feed(spark, root)
    _, latest = time_bounds(feed)
    return lk.transactions_in_recent_days(feed, 31, latest + timedelta(seconds=1))


def trailing_blocks(spark, root):
    return lk.trailing_blocks(_feed(spark, root), 100)


def transactions_of_blocks(spark, root):
    feed = _feed(spark, root)
    return lk.transactions_of_blocks(feed, busiest_producer(feed))


def blocks_with_transactions(spark, root):
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return lk.blocks_with_transactions(feed, lo, hi)


def last_block_height(spark, root):
    return lk.last_block_height(_feed(spark, root))


def block_transaction_ids(spark, root):
    return lk.block_transaction_ids(_feed(spark, root))


def page_by_cursor(spark, root):
    feed = _feed(spark, root)
    return lk.page_by_cursor(feed, after=first_cursor(feed), limit=100)


# --------------------------------------------------------------------------- batching and audits
def batch_manifest(spark, root, batch_size=BATCH):
    return bt.batch_manifest(_feed(spark, root), batch_size, -1)


def assign_balanced_batches(spark, root, batch_size=BATCH):
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return bt.assign_balanced_batches(feed, lo, hi, batch_size)


def split_batches_by_size(spark, root, batch_size=BATCH, max_bytes=MAX_BYTES):
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return bt.split_batches_by_size(feed, lo, hi, batch_size, max_bytes)


def find_height_gaps(spark, root):
    return bt.find_height_gaps(_feed(spark, root), -1)


def check_integrity(spark, root):
    return ig.check_integrity(_feed(spark, root))


# --------------------------------------------------------------------------- streaming
def admit_contiguous(spark, root):
    return ad.admit_contiguous_stream(spark, root, run_dir(spark, "admit_contiguous"))


def tumble_by_height(spark, root, batch_size=BATCH):
    return ad.tumble_by_height(_feed(spark, root), batch_size, -1)


def stream_export_lake(spark, root, batch_size=BATCH):
    return ls.stream_export_lake(spark, root, run_dir(spark, "stream_export_lake"), -1, batch_size)


def resume_export_after_stop(spark, root, batch_size=BATCH):
    """Export one window, stop, then resume from the stored marker; returns the resumed run's files."""
    lake = run_dir(spark, "resume_export_after_stop")
    ls.stream_export_lake(spark, root, lake, -1, batch_size, max_windows=1)
    return ls.resume_export_after_stop(spark, root, lake, -1, batch_size)


def stream_upsert_utxo_state(spark, root):
    return ul.stream_upsert_utxo_state(spark, root, run_dir(spark, "stream_upsert_utxo_state"))


def stream_upsert_relational(spark, root):
    return up.stream_upsert_relational(spark, root, run_dir(spark, "stream_upsert_relational"))


# --------------------------------------------------------------------------- lake files
def backfill_export_range(spark, root, batch_size=BATCH, max_bytes=MAX_BYTES):
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return bf.backfill_export_range(feed, run_dir(spark, "backfill_export_range"), lo, hi, batch_size, max_bytes)


def write_range_files(spark, root, batch_size=BATCH):
    return bf.write_range_files(_feed(spark, root), run_dir(spark, "write_range_files"), batch_size, -1)


def hourly_partitioned_export(spark, root):
    return bf.hourly_partitioned_export(_feed(spark, root), run_dir(spark, "hourly_partitioned_export"))


def lake_read_back(spark, root, batch_size=BATCH):
    """Backfill the whole feed, then read the receipts of the middle half of the heights back."""
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    lake = run_dir(spark, "lake_read_back")
    bf.backfill_export_range(feed, lake, lo, hi, batch_size)
    q = (hi - lo) // 4
    return bf.lake_read_back(spark, lake, lo + q, hi - q)


# --------------------------------------------------------------------------- wire documents
def _wire(spark, root):
    return wire_fns.parsed_records(read_table(spark, root, "wire_records"))


def clean_hex_columns(spark, root):
    return wire_fns.clean_hex_columns(_wire(spark, root))


def clean_unsigned_columns(spark, root):
    return wire_fns.clean_unsigned_columns(_wire(spark, root))


def clean_enum_columns(spark, root):
    return wire_fns.clean_enum_columns(_wire(spark, root))


def clean_time_columns(spark, root):
    return wire_fns.clean_time_columns(_wire(spark, root))


def clean_flag_and_text_columns(spark, root):
    return wire_fns.clean_flag_and_text_columns(_wire(spark, root))


def decode_wire_records(spark, root):
    return wp.publish_wire_records(read_table(spark, root, "wire_records"), run_dir(spark, "decode_wire_records"))


def encode_wire_json(spark, root):
    from utxolake.operators.wire_json import encode_wire_json as encode

    return encode(_feed(spark, root))


# --------------------------------------------------------------------------- conversions
def add_time_offsets(spark, root):
    return cv.add_time_offsets(_feed(spark, root), 90, "minutes")


def add_utxo_keys(spark, root):
    return cv.add_utxo_keys(_feed(spark, root))


def label_outcomes(spark, root):
    return cv.label_outcomes(_feed(spark, root))


# --------------------------------------------------------------------------- analytics
def receipt_kind_summary(spark, root):
    feed = _feed(spark, root)
    lo, hi = height_bounds(feed)
    return an.receipt_kind_summary(feed, lo, hi)


def utxo_balances_by_owner(spark, root):
    return ux.utxo_balances_by_owner(_feed(spark, root))


def contract_call_activity(spark, root):
    return an.contract_call_activity(_feed(spark, root))


def bridge_message_flow_daily(spark, root):
    return an.bridge_message_flow_daily(_feed(spark, root))


def producer_block_counts(spark, root):
    return an.producer_block_counts(_feed(spark, root))


def transaction_status_hourly(spark, root):
    return an.transaction_status_hourly(_feed(spark, root))


def gas_used_per_block(spark, root):
    return an.gas_used_per_block(_feed(spark, root))


def asset_transfer_volume_daily(spark, root):
    return an.asset_transfer_volume_daily(_feed(spark, root))


def block_interval_stats(spark, root):
    return an.block_interval_stats(_feed(spark, root))


def top_contracts_by_calls(spark, root):
    return an.top_contracts_by_calls(_feed(spark, root), 10)


def failed_transaction_reasons(spark, root):
    return an.failed_transaction_reasons(_feed(spark, root))


def approx_daily_active_addresses(spark, root):
    return an.approx_daily_active_addresses(_feed(spark, root))


def approx_receipt_amount_quantiles(spark, root):
    return an.approx_receipt_amount_quantiles(_feed(spark, root))


def transaction_status_hourly_by_producer(spark, root):
    return an.transaction_status_hourly_by_producer(_feed(spark, root))


def bridge_message_lifecycle(spark, root):
    return an.bridge_message_lifecycle(_feed(spark, root))


def minted_asset_supply_daily(spark, root):
    return an.minted_asset_supply_daily(_feed(spark, root))


def address_asset_ledger(spark, root):
    return hd.address_asset_ledger(_feed(spark, root))


def cluster_addresses_by_cospending(spark, root):
    return hd.cluster_addresses_by_cospending(_feed(spark, root))


def lake_manifest_audit(spark, root):
    return la.lake_manifest_audit(read_table(spark, root, "lake_files"))


def load_wire_entities(spark, root):
    return wp.load_wire_entities(read_table(spark, root, "wire_records"), run_dir(spark, "load_wire_entities"))


def encode_entity_documents(spark, root):
    return dc.encode_entity_documents(_feed(spark, root))


def find_records(spark, root):
    """Failed script transactions."""
    return fd.save_records(_feed(spark, root), run_dir(spark, "find_records"), source="transactions", equals={"type": "script", "status": "failed"})
