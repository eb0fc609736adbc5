"""Chain analytics over the model: activity, volumes, gas and timing, per day, hour or key.

Every report is a grouped aggregate with partial (map-side) aggregation, so a hot key such as a
contract called by a tenth of all receipts, or the producer of nearly every block, is combined
on each executor before anything is shuffled. Sums of u64 values use decimal(38,0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.functions import vocab
from utxolake.functions.feed_sql import RECEIPT_TYPE_SQL, SCRIPT_RESULT_LABEL_SQL, day_sql, hex_sql, with_feed
from utxolake.functions.exprs import block_unix_time, hex_text, script_result_label, tx_type, utc_day, utc_hour
from utxolake.operators.lookups import check_range
from utxolake.operators.normalize import receipt_type
from utxolake.sources.feed import Feed

SUM = "decimal(38,0)"


def _sum(c):
    return F.sum(F.col(c).cast(SUM))


def receipt_kind_summary(feed: Feed, start: int = 1, end: int = 100) -> DataFrame:
    """Receipts per kind in a height range: count, distinct transactions and amount moved."""
    check_range(start, end)
    rec = feed.height_range(start, end).paired_receipts(["receipt_type", "amount"])
    kinds_with_amount = ["Call", "Transfer", "TransferOut", "MessageOut"]
    return rec.groupBy(receipt_type().alias("receipt_type")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("tx_id").alias("transactions"),
        F.sum(F.when(F.col("receipt_type").isin(kinds_with_amount), F.col("amount").cast(SUM))).alias("amount"),
    )


def contract_calls(feed: Feed) -> DataFrame:
    """Call receipts of paired statuses with their transaction status."""
    rec = feed.paired_receipts(["receipt_type", "to", "amount"], status_cols=["tx_id", "status"])
    return rec.where(F.col("receipt_type") == "Call")


def contract_call_activity(feed: Feed) -> DataFrame:
    calls = contract_calls(feed)
    failed = F.when(F.lower(F.col("status")) == "failed", F.col("tx_id"))
    agg = calls.groupBy("to").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("tx_id").alias("transactions"),
        F.count_distinct(failed).alias("failed_transactions"),
        _sum("amount").alias("amount"),
        F.min("block_height").alias("first_height"),
        F.max("block_height").alias("last_height"),
    )
    return agg.select(hex_text("to").alias("contract_id"), "calls", "transactions", "failed_transactions",
                      "amount", "first_height", "last_height")


def top_contracts_by_calls(feed: Feed, k: int = 10) -> DataFrame:
    """The k most-called contracts; ties broken by contract id text. Counting is a grouped
    aggregate; only the top-k report itself is ordered."""
    calls = contract_calls(feed).groupBy(hex_text("to").alias("contract_id")).agg(F.count(F.lit(1)).alias("calls"))
    top = calls.orderBy(F.desc("calls"), F.asc("contract_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("calls"), F.asc("contract_id"))).cast("int")
    return top.select(rank.alias("rank"), "contract_id", "calls")


def _block_days(feed: Feed) -> DataFrame:
    return feed.blocks(["header"]).select(
        F.col("height").alias("block_height"), utc_day(block_unix_time("header.time")).alias("day"))


def bridge_message_flow_daily(feed: Feed) -> DataFrame:
    from utxolake.operators.normalize import extract_messages

    m = extract_messages(feed).join(_block_days(feed), "block_height", "inner")
    return m.groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("messages"), _sum("amount").alias("amount"),
        F.count_distinct("recipient").alias("recipients"), F.count_distinct("sender").alias("senders"),
    )


def producer_block_counts(feed: Feed) -> DataFrame:
    blocks = feed.blocks(["producer", "header"]).select(
        F.col("height").alias("block_height"), "producer", utc_day(block_unix_time("header.time")).alias("day"))
    txs = feed.paired([]).groupBy("block_height").agg(F.count(F.lit(1)).alias("txs"))
    b = blocks.join(txs, "block_height", "left")
    agg = b.groupBy("producer", "day").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.coalesce("txs", F.lit(0))).cast("bigint").alias("transactions"),
        F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
    )
    return agg.select(hex_text("producer").alias("producer"), "day", "blocks", "transactions",
                      "first_height", "last_height")


def transaction_status_hourly(feed: Feed) -> DataFrame:
    hours = feed.blocks(["header"]).select(
        F.col("height").alias("block_height"), utc_hour(block_unix_time("header.time")).alias("hour"))
    txs = feed.paired(["kind"], ["tx_id", "status"]).join(hours, "block_height", "inner")
    agg = txs.groupBy("hour", tx_type("kind").alias("type")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("status") == "Failed", 1).otherwise(0)).cast("bigint").alias("failed"),
    )
    return agg.withColumn("failure_rate", F.col("failed") / F.col("transactions"))


def transaction_status_hourly_by_producer(feed: Feed) -> DataFrame:
    """How many transactions of each producer's blocks failed per UTC hour."""
    blocks = feed.blocks(["producer", "header"]).select(
        F.col("height").alias("block_height"), "producer", utc_hour(block_unix_time("header.time")).alias("hour"))
    failed = F.sum(F.when(F.col("status") == "Failed", 1).otherwise(0)).cast("bigint")
    per_block = feed.paired([]).groupBy("block_height").agg(F.count(F.lit(1)).alias("transactions"), failed.alias("failed"))
    agg = per_block.join(blocks, "block_height").groupBy("hour", "producer").agg(
        F.sum("transactions").alias("transactions"), F.sum("failed").alias("failed"))
    return agg.select("hour", hex_text("producer").alias("producer"), "transactions", "failed",
                      (F.col("failed") / F.col("transactions")).alias("failure_rate"))


def bridge_message_lifecycle(feed: Feed) -> DataFrame:
    """Each bridge message from its first import to its first consumption, and how long it waited.

    Events are folded per nonce with associative minima, so a nonce repeated very often is combined
    before the shuffle. A wait is null if either event or its block is missing, and may be negative.
    """
    from utxolake.operators.normalize import extract_messages
    from utxolake.operators.relational import with_block_time

    m = with_block_time(extract_messages(feed).where("nonce is not null"), feed)
    place = F.struct("block_height", "message_index")
    fields = F.struct("block_height", F.unix_seconds("block_time").alias("time"), "sender", "recipient", "amount")
    of = lambda kind, value: F.when(F.col("type") == kind, value)
    first = lambda kind: F.min_by(of(kind, fields), of(kind, place))
    folded = m.groupBy("nonce").agg(
        first("imported").alias("i"), first("consumed").alias("c"),
        F.count(of("imported", 1)).alias("imports"), F.count(of("consumed", 1)).alias("consumptions"))
    known = F.when(F.col("imports") > 0, F.col("i")).otherwise(F.col("c"))
    state = F.when(F.col("consumptions") == 0, "pending").when(F.col("imports") > 0, "consumed").otherwise("unknown_origin")
    return folded.select(
        hex_text("nonce").alias("nonce"), state.alias("state"), hex_text(known["sender"]).alias("sender"),
        hex_text(known["recipient"]).alias("recipient"), known["amount"].alias("amount"), "imports", "consumptions",
        F.col("i.block_height").alias("imported_height"), F.col("c.block_height").alias("consumed_height"),
        (F.col("c.time") - F.col("i.time")).alias("wait_seconds"))


def minted_asset_supply_daily(feed: Feed) -> DataFrame:
    """Minted and burned amounts of each contract's assets per day, and the supply after it.

    Failed transactions mint nothing. Amounts are summed per day first, so the running supply of an
    asset has one row a day. Assets minted before the data may have a negative supply.
    """
    kinds = ["Mint", "Burn"]
    some = feed.keys_matching("feed_receipts", F.col("receipt_type").isin(kinds), ["block_height", "status_index", "receipt_index"])
    rec = some.paired_receipts(["receipt_type", "contract_id", "sub_id", "val"], status_cols=["tx_id", "status"]).where(
        F.col("receipt_type").isin(kinds) & (F.col("status") == "Success") & F.col("contract_id").isNotNull() & F.col("sub_id").isNotNull())
    total = lambda kind: F.sum(F.when(F.col("receipt_type") == kind, F.coalesce("val", F.lit(0)).cast(SUM)).otherwise(0)).cast(SUM)
    days = rec.join(_block_days(feed), "block_height").groupBy("contract_id", "sub_id", "day").agg(total("Mint").alias("minted"), total("Burn").alias("burned"))
    so_far = Window.partitionBy("contract_id", "sub_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    supply = F.sum(F.col("minted") - F.col("burned")).over(so_far).cast(SUM)
    return days.select(hex_text("contract_id").alias("contract_id"), hex_text("sub_id").alias("sub_id"), "day", "minted", "burned", supply.alias("supply"))


def gas_used_per_block(feed: Feed) -> DataFrame:
    """Per distinct block: paired transactions, their status gas and fees, and script gas used."""
    blocks = feed.blocks([]).select(F.col("height").alias("block_height"))
    txs = feed.paired([], ["tx_id", "total_gas", "total_fee"]).groupBy("block_height").agg(
        F.count(F.lit(1)).alias("transactions"), _sum("total_gas").alias("total_gas"),
        _sum("total_fee").alias("total_fee"))
    scripts = (
        feed.paired_receipts(["receipt_type", "gas_used"]).where(F.col("receipt_type") == "ScriptResult")
        .groupBy("block_height").agg(_sum("gas_used").alias("script_gas_used"))
    )
    zero = F.lit(0).cast(SUM)
    out = blocks.join(txs, "block_height", "left").join(scripts, "block_height", "left")
    return out.select(
        F.col("block_height").alias("height"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("total_gas", zero).alias("total_gas"),
        F.coalesce("total_fee", zero).alias("total_fee"),
        F.coalesce("script_gas_used", zero).alias("script_gas_used"),
    )


def asset_transfer_volume_daily(feed: Feed) -> DataFrame:
    rec = feed.paired_receipts(["receipt_type", "asset_id", "amount"], status_cols=["tx_id", "status"])
    rec = rec.where(F.col("receipt_type").isin("Transfer", "TransferOut") & (F.col("status") == "Success"))
    rec = rec.join(_block_days(feed), "block_height", "inner")
    agg = rec.groupBy("day", "asset_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(F.col("receipt_type") == "Transfer", 1).otherwise(0)).cast("bigint").alias("to_contracts"),
        F.sum(F.when(F.col("receipt_type") == "TransferOut", 1).otherwise(0)).cast("bigint").alias("to_addresses"),
        _sum("amount").alias("volume"),
    )
    return agg.select("day", hex_text("asset_id").alias("asset_id"), "transfers", "to_contracts",
                      "to_addresses", "volume")


def block_interval_stats(feed: Feed) -> DataFrame:
    """Seconds between each block and the one at the height below, per day of the upper block.

    The predecessor is found by an equi-join on ``height - 1`` rather than an ordered window, so
    it partitions like any join.
    """
    t = feed.blocks(["header"]).select("height", block_unix_time("header.time").alias("t"),
                                        utc_day(block_unix_time("header.time")).alias("day"))
    prev = t.select((F.col("height") + 1).alias("height"), F.col("t").alias("t_prev"))
    iv = t.join(prev, "height", "inner").select("day", (F.col("t") - F.col("t_prev")).alias("secs"))
    return iv.groupBy("day").agg(
        F.count(F.lit(1)).alias("intervals"), F.avg("secs").alias("mean_secs"),
        F.min("secs").alias("min_secs"), F.max("secs").alias("max_secs"),
    )


def script_outcomes(feed: Feed) -> DataFrame:
    """tx key -> label of the transaction's ScriptResult receipt (first by position)."""
    rec = feed.receipts(["receipt_type", "result"]).where(F.col("receipt_type") == "ScriptResult")
    return rec.groupBy("block_height", F.col("status_index").alias("tx_index")).agg(
        F.min_by(script_result_label("result"), "receipt_index").alias("outcome"))


def failed_transaction_reasons(feed: Feed) -> DataFrame:
    failed = feed.paired([], ["tx_id", "status", "reason", "total_gas"]).where(F.col("status") == "Failed")
    rows = failed.join(script_outcomes(feed), ["block_height", "tx_index"], "left")
    return rows.groupBy("reason", "outcome").agg(
        F.count(F.lit(1)).alias("failed"), _sum("total_gas").alias("gas"))


def coin_addresses_by_day(feed: Feed) -> DataFrame:
    """(day, address) rows: coin input owners and coin/change/variable output recipients."""
    from utxolake.operators.normalize import exploded_inputs, exploded_outputs

    ins = exploded_inputs(feed).where(F.col("i.kind").isin(vocab.COIN_INPUTS)).select(
        "block_height", F.col("i.owner").alias("address"))
    outs = exploded_outputs(feed).where(F.col("o.kind").isin("Coin", "Change", "Variable")).select(
        "block_height", F.col("o.to").alias("address"))
    both = ins.unionByName(outs).where(F.col("address").isNotNull())
    return both.join(_block_days(feed), "block_height", "inner").select("day", "address")


def approx_daily_active_addresses(feed: Feed, rsd: float = 0.005) -> DataFrame:
    """Distinct coin addresses per day, estimated with HyperLogLog++ (relative error ``rsd``).

    The sketch is merged map-side, so a day's addresses are never gathered in one task.
    """
    a = coin_addresses_by_day(feed)
    return a.groupBy("day").agg(F.approx_count_distinct("address", rsd).cast("double").alias("active_estimate"))


def approx_receipt_amount_quantiles(feed: Feed, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of receipt amounts per kind, as amounts that occur in the group.

    A mergeable sketch finds each quantile with a rank error of about 1 / ``accuracy``, but only as a double, which up to
    2,048 different amounts near 2^64 share. The amounts with that double are then counted exactly, and the one at the wanted rank is taken.
    """
    shares = (0.5, 0.99)
    rec = feed.paired_receipts(["receipt_type", "amount"]).where(F.col("amount").isNotNull())
    rec = rec.select(receipt_type().alias("receipt_type"), "amount", F.col("amount").cast("double").alias("rough"))
    sketch = rec.groupBy("receipt_type").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("rough", shares, accuracy).alias("marks"))
    marks = sketch.select("receipt_type", "n", F.posexplode("marks").alias("k", "mark"))  # two rows for each of thirteen kinds
    keys = ["receipt_type", "n", "k"]
    near = rec.join(F.broadcast(marks), "receipt_type").where("rough <= mark")
    counts = near.groupBy(*keys, F.when(F.col("rough") == F.col("mark"), F.col("amount")).alias("amount")).agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("amount")))
    rank = F.ceil(F.col("n") * F.element_at(F.array(*map(F.lit, shares)), F.col("k") + 1))
    found = counts.select(*keys, "amount", (upto >= rank).alias("reached")).groupBy(*keys).agg(
        F.coalesce(F.min(F.when(F.col("reached"), F.col("amount"))), F.max("amount")).alias("amount"))
    of = lambda k: F.max(F.when(F.col("k") == k, F.col("amount")))
    return found.groupBy("receipt_type", "n").agg(of(0).alias("p50"), of(1).alias("p99"))


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the reports above, over views named like the feed tables.
# Range and key parameters are the ones the standard jobs derive from the tables.

RECEIPT_KIND_SUMMARY_SQL = with_feed() + f"""
SELECT {RECEIPT_TYPE_SQL} AS receipt_type, count(*) AS receipts, count(DISTINCT tx_id) AS transactions,
       CAST(sum(CASE WHEN receipt_type IN ('Call', 'Transfer', 'TransferOut', 'MessageOut') THEN amount END)
            AS DECIMAL(38,0)) AS amount
FROM paired_recs
WHERE block_height BETWEEN (SELECT min(height) FROM feed_blocks) AND (SELECT max(height) FROM feed_blocks)
GROUP BY 1
"""

CONTRACT_CALL_ACTIVITY_SQL = with_feed() + f"""
SELECT {hex_sql('"to"')} AS contract_id, count(*) AS calls, count(DISTINCT tx_id) AS transactions,
       count(DISTINCT CASE WHEN lower(status) = 'failed' THEN tx_id END) AS failed_transactions,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount, min(block_height) AS first_height,
       max(block_height) AS last_height
FROM paired_recs WHERE receipt_type = 'Call' GROUP BY "to"
"""

TOP_CONTRACTS_BY_CALLS_SQL = with_feed() + f"""
SELECT CAST(row_number() OVER (ORDER BY calls DESC, contract_id ASC NULLS FIRST) AS INTEGER) AS rank,
       contract_id, calls
FROM (SELECT {hex_sql('"to"')} AS contract_id, count(*) AS calls FROM paired_recs
      WHERE receipt_type = 'Call' GROUP BY 1)
ORDER BY calls DESC, contract_id ASC NULLS FIRST LIMIT 10
"""

BRIDGE_MESSAGE_FLOW_DAILY_SQL = with_feed() + f"""
SELECT {day_sql('b.t')} AS day, m.type, count(*) AS messages, CAST(sum(m.amount) AS DECIMAL(38,0)) AS amount,
       count(DISTINCT m.recipient) AS recipients, count(DISTINCT m.sender) AS senders
FROM msgs m JOIN blocks b ON b.height = m.block_height
GROUP BY 1, 2
"""

PRODUCER_BLOCK_COUNTS_SQL = with_feed() + f"""
SELECT {hex_sql('b.producer')} AS producer, {day_sql('b.t')} AS day, count(*) AS blocks,
       CAST(sum(coalesce(p.n, 0)) AS BIGINT) AS transactions, min(b.height) AS first_height,
       max(b.height) AS last_height
FROM blocks b LEFT JOIN (SELECT block_height, count(*) AS n FROM paired GROUP BY 1) p ON p.block_height = b.height
GROUP BY b.producer, 2
"""

GAS_USED_PER_BLOCK_SQL = with_feed() + """
SELECT b.height, CAST(coalesce(p.n, 0) AS BIGINT) AS transactions,
       CAST(coalesce(p.g, 0) AS DECIMAL(38,0)) AS total_gas, CAST(coalesce(p.f, 0) AS DECIMAL(38,0)) AS total_fee,
       CAST(coalesce(r.u, 0) AS DECIMAL(38,0)) AS script_gas_used
FROM blocks b
LEFT JOIN (SELECT block_height, count(*) AS n, sum(total_gas) AS g, sum(total_fee) AS f FROM paired GROUP BY 1) p
  ON p.block_height = b.height
LEFT JOIN (SELECT block_height, sum(gas_used) AS u FROM paired_recs WHERE receipt_type = 'ScriptResult'
           GROUP BY 1) r ON r.block_height = b.height
"""

ASSET_TRANSFER_VOLUME_DAILY_SQL = with_feed() + f"""
SELECT {day_sql('b.t')} AS day, {hex_sql('r.asset_id')} AS asset_id, count(*) AS transfers,
       count(*) FILTER (WHERE r.receipt_type = 'Transfer') AS to_contracts,
       count(*) FILTER (WHERE r.receipt_type = 'TransferOut') AS to_addresses,
       CAST(sum(r.amount) AS DECIMAL(38,0)) AS volume
FROM paired_recs r JOIN blocks b ON b.height = r.block_height
WHERE r.receipt_type IN ('Transfer', 'TransferOut') AND r.status = 'Success'
GROUP BY 1, r.asset_id
"""

BLOCK_INTERVAL_STATS_SQL = with_feed() + f"""
SELECT {day_sql('a.t')} AS day, count(*) AS intervals, avg(a.t - p.t) AS mean_secs,
       min(a.t - p.t) AS min_secs, max(a.t - p.t) AS max_secs
FROM blocks a JOIN blocks p ON p.height = a.height - 1
GROUP BY 1
"""

FAILED_TRANSACTION_REASONS_SQL = with_feed(f"""
outcomes AS (SELECT block_height, status_index, arg_min({SCRIPT_RESULT_LABEL_SQL}, receipt_index) AS outcome
             FROM recs WHERE receipt_type = 'ScriptResult' GROUP BY 1, 2)
""") + """
SELECT p.reason, o.outcome, count(*) AS failed, CAST(sum(p.total_gas) AS DECIMAL(38,0)) AS gas
FROM paired p LEFT JOIN outcomes o ON o.block_height = p.block_height AND o.status_index = p.tx_index
WHERE p.status = 'Failed'
GROUP BY 1, 2
"""
