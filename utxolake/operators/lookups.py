"""Range, time and key lookups over the model, and keyset paging.

Filters on raw feed columns are applied before any projection so Catalyst pushes them into the
Parquet scan; filters on derived columns (hex text) run after the projection.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.functions.exprs import (
    block_timestamp,
    height_cursor,
    parse_hex_param,
    tx_type,
)
from utxolake.functions.feed_sql import RECEIPT_TYPE_SQL, hex_sql, with_feed, wrap_sql
from utxolake.operators.normalize import normalize_blocks, receipt_type
from utxolake.sources.feed import Feed


class InvalidRange(ValueError):
    """A height or time range whose start lies after its end."""


def check_range(start: int, end: int) -> None:
    if start > end:
        raise InvalidRange(f"invalid range: start {start} > end {end}")


# --------------------------------------------------------------------------- blocks
def blocks_in_height_range(feed: Feed, start: int, end: int) -> DataFrame:
    """Blocks with start <= height <= end (inclusive); a reversed range is an error."""
    check_range(start, end)
    blocks = normalize_blocks(feed.height_range(start, end))
    return blocks.select("height", "id", "producer", "time", "transaction_count")


_TIME_OPS = {
    "after": lambda t, a, b: t > a,
    "before": lambda t, a, b: t < a,
    "equal": lambda t, a, b: t == a,
    "at_or_after": lambda t, a, b: t >= a,
    "at_or_before": lambda t, a, b: t <= a,
    "between": lambda t, a, b: (t >= a) & (t <= b),
    "strictly_between": lambda t, a, b: (t > a) & (t < b),
}


def filter_by_time(df: DataFrame, column: str, op: str, t1: datetime, t2: datetime | None = None) -> DataFrame:
    """Compare a timestamp column with one or two instants."""
    if op not in _TIME_OPS:
        raise ValueError(f"unknown time comparison {op!r}")
    if op in ("between", "strictly_between"):
        if t2 is None:
            raise ValueError(f"{op} needs two instants")
        if t1 > t2:
            return df.limit(0)
    a = F.lit(t1).cast("timestamp")
    b = F.lit(t2).cast("timestamp") if t2 is not None else None
    return df.where(_TIME_OPS[op](F.col(column), a, b))


def blocks_between_times(feed: Feed, op: str, t1: datetime, t2: datetime | None = None) -> DataFrame:
    blocks = feed.blocks(["header"]).select("height", block_timestamp("header.time").alias("block_time"))
    return filter_by_time(blocks, "block_time", op, t1, t2)


def trailing_blocks(feed: Feed, n: int | None, bucket_width: int = 1 << 20) -> DataFrame:
    """The n highest distinct heights (all when n is null or exceeds their number).

    The cut-off height is found without ranking the whole table: distinct heights are counted
    per fixed-width height bucket (one small row per bucket), the bucket holding the n-th height
    from the top is located from those counts, and only that bucket is ordered.
    """
    blocks = feed.blocks(["block_id", "header"]).select(
        "height", "block_id", block_timestamp("header.time").alias("block_time"))
    if n is None:
        return blocks
    if n <= 0:
        raise ValueError("n must be a positive integer or null")
    heights = blocks.select("height")
    counts = (
        heights.groupBy(F.floor(F.col("height") / bucket_width).alias("bucket")).count()
        .orderBy(F.desc("bucket")).collect()
    )
    remaining = n
    for row in counts:
        if row["count"] >= remaining:
            cutoff = (
                heights.where(F.floor(F.col("height") / bucket_width) == row["bucket"])
                .orderBy(F.desc("height")).limit(remaining).agg(F.min("height")).first()[0]
            )
            return blocks.where(F.col("height") >= cutoff)
        remaining -= row["count"]
    return blocks


def last_block_height(feed: Feed) -> DataFrame:
    """The highest stored height (null when empty) and the number of distinct heights."""
    b = feed.raw("feed_blocks").select("height")
    return b.agg(F.max("height").alias("last_height"), F.count_distinct("height").alias("blocks"))


# --------------------------------------------------------------------------- transactions
def block_tx_lists(feed: Feed) -> DataFrame:
    """height -> the block's paired transactions ordered by position (ids and types).

    Transactions are grouped per block, whose size the block gas limit bounds.
    """
    paired = feed.paired(["kind"])
    return paired.groupBy(F.col("block_height").alias("height")).agg(
        F.array_sort(F.collect_list(F.struct("tx_index", "tx_id", tx_type("kind").alias("type")))).alias("txs")
    )


def block_transaction_ids(feed: Feed) -> DataFrame:
    blocks = feed.blocks([]).select("height")
    out = blocks.join(block_tx_lists(feed), "height", "left")
    return out.select("height", F.coalesce(F.col("txs.tx_id"), F.array().cast("array<binary>")).alias("tx_ids"))


def blocks_with_transactions(feed: Feed, start: int, end: int) -> DataFrame:
    check_range(start, end)
    f = feed.height_range(start, end)
    blocks = f.blocks(["block_id"]).select("height", "block_id")
    out = blocks.join(block_tx_lists(f), "height", "left")
    ids = F.coalesce(F.col("txs.tx_id"), F.array().cast("array<binary>"))
    return out.select(
        "height", "block_id", F.size(ids).cast("bigint").alias("tx_count"), ids.alias("tx_ids"),
        F.coalesce(F.col("txs.type"), F.array().cast("array<string>")).alias("tx_types"),
    )


def transactions_of_blocks(feed: Feed, producer: bytes | str) -> DataFrame:
    """Paired transactions of the blocks made by ``producer`` (a semi-join on block height)."""
    p = parse_hex_param(producer)
    heights = feed.blocks(["producer"]).where(F.col("producer") == F.lit(p)).select(
        F.col("height").alias("block_height"))
    paired = feed.paired(["kind"])
    return paired.join(heights, "block_height", "left_semi").select(
        "block_height", "tx_index", "tx_id", tx_type("kind").alias("type"))


def transactions_in_recent_days(feed: Feed, days: int, now: datetime) -> DataFrame:
    """Paired transactions whose block time is at or after ``now - days``; later times pass."""
    if days < 0:
        raise ValueError("days must be non-negative")
    blocks = feed.blocks(["header"]).select(
        F.col("height").alias("block_height"), block_timestamp("header.time").alias("block_time"))
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(days))
    blocks = blocks.where(F.col("block_time") >= cutoff)
    paired = feed.paired([])
    return paired.join(blocks, "block_height", "inner").select("tx_id", "block_height", "tx_index", "block_time")


# --------------------------------------------------------------------------- keyed lookups
def receipts_for_contract(feed: Feed, contract: str | bytes, from_height: int | None = None) -> DataFrame:
    """Receipts whose from/to/contract id is ``contract``. The byte match on the raw id columns
    is pushed to the scan; the model's column rules then decide which receipts really match."""
    from utxolake.operators.relational import RECEIPT_TABLE_FEED_COLUMNS, receipts_table

    c = parse_hex_param(contract)
    h = "0x" + c.hex()
    f = feed.height_range(from_height, None) if from_height is not None else feed
    match = (F.col("id") == F.lit(c)) | (F.col("to") == F.lit(c)) | (F.col("contract_id") == F.lit(c))
    f = f.keys_matching("feed_receipts", match, ["block_height", "status_index", "receipt_index"])
    rt = receipts_table(f, f.paired_receipts(RECEIPT_TABLE_FEED_COLUMNS))
    rt = rt.where((F.col("from_contract_id") == h) | (F.col("to_contract_id") == h) | (F.col("contract_id") == h))
    return rt.select("tx_id", "receipt_index", "block_height", "type", "from_contract_id", "to_contract_id",
                     "contract_id", "amount")


def messages_for_recipient(feed: Feed, recipient: str | bytes, type_: str | None = None) -> DataFrame:
    from utxolake.operators.relational import messages_table

    r = parse_hex_param(recipient)
    f = feed.keys_matching("feed_events", F.col("recipient") == F.lit(r), ["block_height", "event_index"])
    m = messages_table(f).where(F.col("recipient") == "0x" + r.hex())
    if type_ is not None:
        m = m.where(F.col("type") == type_.strip().lower())
    return m.select("block_height", "message_index", "type", "sender", "nonce", "amount")


# --------------------------------------------------------------------------- paging
def _parse_cursor(cursor: str) -> tuple[int, int, int]:
    parts = cursor.split("-")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        raise ValueError(f"bad cursor {cursor!r}: expected three decimal numbers 'h-t-i'")
    return int(parts[0]), int(parts[1]), int(parts[2])


def page_by_cursor(feed: Feed, after: str | None = None, before: str | None = None, limit: int = 100) -> DataFrame:
    """Keyset page of receipts in (block_height, tx_index, receipt_index) order.

    Cursors compare as number tuples. The height part of a cursor bounds the scan, and the
    page itself is a top-``limit`` (the only rows that leave the executors).
    """
    key = F.struct("block_height", "tx_index", "receipt_index")
    lo = _parse_cursor(after) if after else None
    hi = _parse_cursor(before) if before else None
    f = feed.height_range(lo[0] if lo else None, hi[0] if hi else None)
    rec = f.paired_receipts(["receipt_type"])
    def literal(cursor):
        return F.struct(F.lit(cursor[0]).cast("bigint").alias("block_height"),
                        F.lit(cursor[1]).cast("int").alias("tx_index"),
                        F.lit(cursor[2]).cast("int").alias("receipt_index"))

    if lo:
        rec = rec.where(key > literal(lo))
    if hi:
        rec = rec.where(key < literal(hi))
    order = ["block_height", "tx_index", "receipt_index"]
    if hi and not lo:
        page = rec.orderBy(*[F.desc(c) for c in order]).limit(limit)
    else:
        page = rec.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return page.select(
        height_cursor("block_height", "tx_index", "receipt_index").alias("cursor"),
        "block_height", "tx_index", "receipt_index", "tx_id", receipt_type().alias("type"), rank.alias("rank"),
    )


# --------------------------------------------------------------------------- reference SQL
LAST_BLOCK_HEIGHT_SQL = """
SELECT max(height) AS last_height, count(DISTINCT height) AS blocks FROM feed_blocks
"""

MESSAGES_FOR_RECIPIENT_SQL = with_feed() + f"""
SELECT block_height, message_index, type, {hex_sql('sender')} AS sender, {hex_sql('nonce')} AS nonce,
       {wrap_sql('amount')} AS amount
FROM msgs
WHERE recipient = (SELECT recipient FROM msgs WHERE recipient IS NOT NULL
                   GROUP BY recipient ORDER BY count(*) DESC, hex(recipient) LIMIT 1)
"""

RECEIPTS_FOR_CONTRACT_SQL = with_feed(f"""
target AS (SELECT "to" AS c FROM recs WHERE receipt_type = 'Call' AND "to" IS NOT NULL
           GROUP BY "to" ORDER BY count(*) DESC, hex("to") LIMIT 1),
rows AS (
  SELECT r.*,
         CASE WHEN receipt_type IN ('Call', 'Transfer') THEN id END AS from_c,
         CASE WHEN receipt_type IN ('Call', 'Transfer') THEN "to" END AS to_c,
         CASE WHEN receipt_type IN ('Return', 'ReturnData', 'Panic', 'Revert', 'Log', 'LogData', 'TransferOut')
              THEN id WHEN receipt_type IN ('Mint', 'Burn') THEN contract_id END AS own_c
  FROM paired_recs r)
""") + f"""
SELECT {hex_sql('tx_id')} AS tx_id, receipt_index, block_height, {RECEIPT_TYPE_SQL} AS type,
       {hex_sql('from_c')} AS from_contract_id, {hex_sql('to_c')} AS to_contract_id,
       {hex_sql('own_c')} AS contract_id,
       CASE WHEN receipt_type IN ('Call', 'Transfer', 'TransferOut', 'MessageOut') THEN {wrap_sql('amount')} END
         AS amount
FROM rows, target
WHERE from_c = target.c OR to_c = target.c OR own_c = target.c
"""
