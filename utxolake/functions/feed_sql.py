"""SQL building blocks (DuckDB dialect) that state the feed's distinct and paired rows.

They serve as independent reference definitions of the jobs' results: each reference query
is a constant beside its job, built from these common table expressions over views named like
the feed tables.
"""

from __future__ import annotations

from utxolake.functions.vocab import RECEIPT_TYPES

TAI64 = "4611686018427387914"


def _case(column: str, table: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{raw}' THEN '{value}'" for raw, value in table.items())
    return f"CASE {column} {whens} END"


RECEIPT_TYPE_SQL = _case("receipt_type", RECEIPT_TYPES)

SCRIPT_RESULT_LABEL_SQL = (
    "CASE WHEN result = 'Success' THEN 'success' WHEN result = 'Revert' THEN 'revert' "
    "WHEN result = 'Panic' THEN 'panic' "
    r"WHEN regexp_matches(result, '^GenericFailure\(\d+\)$') THEN "
    r"'generic_failure(' || regexp_extract(result, '^GenericFailure\((\d+)\)$', 1) || ')' "
    "ELSE 'unknown' END"
)


def hex_sql(expr: str) -> str:
    return f"('0x' || lower(hex({expr})))"


def wrap_sql(expr: str) -> str:
    return (f"(CASE WHEN {expr} >= 9223372036854775808 THEN CAST({expr} - 18446744073709551616 AS BIGINT) "
            f"ELSE CAST({expr} AS BIGINT) END)")


def day_sql(seconds: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(({seconds}) / 86400) AS INTEGER) AS DATE)"


# Distinct blocks (earliest delivery), transactions, statuses, receipts and message events, and
# the positional pairing of transactions with statuses.
DISTINCT_FEED_SQL = f"""
blocks AS (
  SELECT height, min(received_at) AS received_at, arg_min(producer, received_at) AS producer,
         arg_min(header.time, received_at) - {TAI64} AS t
  FROM feed_blocks GROUP BY height),
txs AS (SELECT DISTINCT ON (block_height, tx_index) block_height, tx_index, kind, inputs, outputs
        FROM feed_transactions ORDER BY block_height, tx_index, received_at),
sts AS (SELECT DISTINCT ON (block_height, status_index) block_height, status_index, tx_id, status,
               reason, total_gas, total_fee FROM feed_statuses ORDER BY block_height, status_index, received_at),
paired AS (SELECT t.block_height, t.tx_index, t.kind, t.inputs, t.outputs, s.tx_id, s.status, s.reason,
                  s.total_gas, s.total_fee
           FROM txs t JOIN sts s ON t.block_height = s.block_height AND t.tx_index = s.status_index),
recs AS (SELECT DISTINCT ON (block_height, status_index, receipt_index) block_height, status_index,
                receipt_index, tx_id AS receipt_tx_id, receipt_type, id, "to", amount, asset_id, gas_used,
                result, contract_id FROM feed_receipts
         ORDER BY block_height, status_index, receipt_index, received_at),
paired_recs AS (SELECT r.*, p.tx_id, p.status, p.tx_index FROM recs r
                JOIN paired p ON r.block_height = p.block_height AND r.status_index = p.tx_index),
msgs AS (SELECT block_height, event_index AS message_index,
                CASE event_type WHEN 'MessageImported' THEN 'imported' ELSE 'consumed' END AS type,
                sender, recipient, nonce, amount
         FROM (SELECT DISTINCT ON (block_height, event_index) * FROM feed_events
               ORDER BY block_height, event_index, received_at)
         WHERE event_type IN ('MessageImported', 'MessageConsumed'))
"""

# UTXO events of paired transactions, with text ids and full amounts.
UTXO_EVENTS_SQL = f"""
ins AS (SELECT block_height, tx_index, tx_id, unnest(inputs) AS i,
               unnest(range(CAST(len(inputs) AS BIGINT))) AS position FROM paired),
outs AS (SELECT block_height, tx_index, tx_id, unnest(outputs) AS o,
                unnest(range(CAST(len(outputs) AS BIGINT))) AS position FROM paired),
events AS (
  SELECT block_height, tx_index, position, tx_id,
         {hex_sql('i.utxo_id.tx_id')} || lpad(lower(printf('%x', i.utxo_id.output_index)), 4, '0') AS utxo_id,
         CASE WHEN i.kind = 'Contract' THEN 'input_contract' ELSE 'input_coin' END AS type, 'spent' AS status,
         CASE WHEN i.kind <> 'Contract' THEN i.amount END AS amount,
         CASE WHEN i.kind <> 'Contract' THEN {hex_sql('i.asset_id')} END AS asset_id,
         CASE WHEN i.kind <> 'Contract' THEN {hex_sql('i.owner')} END AS to_address,
         CASE WHEN i.kind = 'Contract' THEN {hex_sql('i.contract_id')} END AS contract_id
  FROM ins WHERE i.kind IN ('Contract', 'CoinSigned', 'CoinPredicate')
  UNION ALL
  SELECT block_height, tx_index, position, tx_id,
         {hex_sql('tx_id')} || lpad(lower(printf('%x', position)), 4, '0') AS utxo_id,
         CASE o.kind WHEN 'Coin' THEN 'output_coin' WHEN 'Change' THEN 'output_change'
              ELSE 'output_variable' END AS type, 'unspent' AS status,
         o.amount, {hex_sql('o.asset_id')}, {hex_sql('o."to"')}, CAST(NULL AS VARCHAR)
  FROM outs WHERE o.kind IN ('Coin', 'Change', 'Variable')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY utxo_id, status
                                        ORDER BY block_height, tx_index, position) AS rn FROM events),
c AS (SELECT * FROM ranked WHERE status = 'unspent' AND rn = 1),
s AS (SELECT * FROM ranked WHERE status = 'spent' AND rn = 1),
state AS (
  SELECT ids.utxo_id,
         CASE WHEN s.utxo_id IS NOT NULL THEN 'spent' ELSE 'unspent' END AS status,
         CASE WHEN c.utxo_id IS NOT NULL THEN c.type ELSE s.type END AS type,
         CASE WHEN c.utxo_id IS NOT NULL THEN c.amount ELSE s.amount END AS amount,
         CASE WHEN c.utxo_id IS NOT NULL THEN c.asset_id ELSE s.asset_id END AS asset_id,
         CASE WHEN c.utxo_id IS NOT NULL THEN c.to_address ELSE s.to_address END AS to_address,
         CASE WHEN c.utxo_id IS NOT NULL THEN c.contract_id ELSE s.contract_id END AS contract_id,
         {hex_sql('c.tx_id')} AS created_tx_id, c.block_height AS created_height,
         {hex_sql('s.tx_id')} AS spent_tx_id, s.block_height AS spent_height
  FROM (SELECT DISTINCT utxo_id FROM events) ids
  LEFT JOIN c ON c.utxo_id = ids.utxo_id LEFT JOIN s ON s.utxo_id = ids.utxo_id)
"""


def with_feed(*ctes: str) -> str:
    return "WITH " + ",\n".join([DISTINCT_FEED_SQL.strip(), *[c.strip() for c in ctes]]) + "\n"
