"""Batching and height audits against brute-force Python versions on built and given heights."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedrows import block, make_feed, status, tx
from utxolake.operators import batching
from utxolake.sources.feed import Feed
from utxolake.streaming.admission import admitted_blocks


def brute_gaps(heights, after):
    hs = sorted({h for h in heights if h > after})
    out, prev = [], after
    for h in hs:
        if h - prev > 1:
            out.append(("gap", prev + 1, h - 1, h - prev - 1))
        prev = h
    counts = {}
    for h in heights:
        if h > after:
            counts[h] = counts.get(h, 0) + 1
    out += [("repeat", h, h, n) for h, n in counts.items() if n > 1]
    return sorted(out)


@pytest.mark.parametrize("heights,after", [
    ([0, 1, 2, 5, 6, 6, 9], -1), ([3, 4, 4, 4, 10], 2), ([1, 2, 3], -1), ([], -1), ([7], 0)])
def test_gaps_match_brute_force(spark, heights, after):
    feed = make_feed(spark, blocks=[block(h, received_s=i) for i, h in enumerate(heights)])
    got = sorted(tuple(r) for r in batching.find_height_gaps(feed, after).collect())
    assert got == brute_gaps(heights, after)


def test_gap_buckets_span_edges(spark):
    heights = [0, 1, 3, 70000, 70001, 140005]
    df = spark.createDataFrame([(h,) for h in heights], "height bigint")
    got = sorted(tuple(r) for r in batching.height_gaps(df, -1, bucket_width=16).collect())
    assert got == [g for g in brute_gaps(heights, -1) if g[0] == "gap"]


def test_admission_stops_at_first_hole(spark):
    feed = make_feed(spark, blocks=[block(h) for h in [0, 1, 2, 4, 5, 2]])
    assert sorted(r.height for r in admitted_blocks(feed.raw("feed_blocks"), -1).collect()) == [0, 1, 2]
    assert admitted_blocks(feed.raw("feed_blocks"), 5).count() == 0


def brute_split(blocks, max_bytes):
    parts, stack = [], [blocks]
    while stack:
        part = stack.pop()
        total = sum(b for _, b in part)
        if total > max_bytes and len(part) > 1:
            mid = len(part) // 2
            stack += [part[mid:], part[:mid]]
        else:
            parts.append((part[0][0], part[-1][0], len(part), total))
    return sorted(parts)


def test_split_matches_brute_force(spark):
    sizes = {h: 100 * (h % 7 + 1) for h in range(0, 23) if h not in (4, 5)}
    txs = [tx(h, 0, "Script", raw_payload=b"x" * n, witnesses=None, script=None, script_data=None)
           for h, n in sizes.items()]
    sts = [status(h, 0, h) for h in sizes]
    feed = make_feed(spark, blocks=[block(h) for h in sizes], transactions=txs, statuses=sts)
    got = sorted(tuple(r) for r in batching.split_batches_by_size(feed, 0, 22, 10, 900).collect())
    width = batching.balanced_width(0, 22, 10)
    want = []
    for start in range(0, 23, width):
        members = [(h, sizes[h]) for h in sorted(sizes) if start <= h <= min(start + width - 1, 22)]
        if members:
            want += brute_split(members, 900)
    assert got == sorted(want)


def test_split_on_given_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = Feed(spark, root)
    sizes = {r.height: r.bytes for r in batching.block_sizes(feed).collect()}
    heights = sorted(r.height for r in feed.raw("feed_blocks").select("height").distinct().collect())
    lo, hi = heights[0], heights[-1]
    got = sorted(tuple(r) for r in batching.split_batches_by_size(feed, lo, hi, 4, 20000).collect())
    width = batching.balanced_width(lo, hi, 4)
    want = []
    for start in range(lo, hi + 1, width):
        members = [(h, sizes.get(h, 0)) for h in heights if start <= h <= min(start + width - 1, hi)]
        if members:
            want += brute_split(members, 20000)
    assert got == sorted(want)


def test_batch_manifest_keys(spark):
    feed = make_feed(spark, blocks=[block(h) for h in [0, 1, 2, 3, 5]])
    rows = {r.batch: r for r in batching.batch_manifest(feed, 3, -1).collect()}
    assert rows[0].full and rows[0].blocks_key == "v1/mainnet/blocks/0000000000-0000000002.avro"
    assert not rows[1].full and rows[1].block_count == 2 and rows[1].last_height == 5
    assert Decimal(rows[1].first_height) == 3


def test_trailing_blocks_exact_cutoff(spark):
    from utxolake.operators.lookups import trailing_blocks

    heights = [0, 1, 2, 10, 11, 40, 41, 42]
    feed = make_feed(spark, blocks=[block(h) for h in heights])
    for n in [1, 3, 5, 8, 20]:
        got = sorted(r.height for r in trailing_blocks(feed, n, bucket_width=4).collect())
        assert got == sorted(heights)[-n:], n
    assert trailing_blocks(feed, None).count() == len(heights)
    assert trailing_blocks(feed, 2).where(F.col("block_time").isNull()).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_split_parts_random_batches(spark, seed):
    import random

    rng = random.Random(seed)
    rows, want = [], []
    for batch in range(4):
        n = rng.randint(1, 37)
        heights = sorted(rng.sample(range(batch * 1000, batch * 1000 + 200), n))
        sizes = [rng.choice([0, 5, 50, 500, 5000]) for _ in heights]
        rows += [(h, b, batch * 1000) for h, b in zip(heights, sizes)]
        want += brute_split(list(zip(heights, sizes)), 2000)
    sized = spark.createDataFrame(rows, "height bigint, bytes bigint, batch_start bigint")
    got = sorted(tuple(r) for r in batching.split_parts(sized, 2000).collect())
    assert got == sorted(want)
