"""Unique keys of the relational model where the feed repeats a transaction id."""

from feedrows import BASE_ASSET, b32, block, coin_input, make_feed, status, tx

from utxolake.plans import model


def test_only_repeated_ids_are_looked_at_again(spark, scratch, monkeypatch):
    coins = [coin_input("CoinSigned", 50, k, 10 + k, BASE_ASSET, b32(k, 0xAA)) for k in range(3)]
    tags = {1: 1, 2: 2, 3: 3, 4: 2}  # height to transaction: number 2 stands at heights 2 and 4, there with more inputs
    feed = make_feed(spark, [block(h) for h in tags], [tx(h, 0, inputs=coins[: max(1, h - 1)]) for h in tags], [status(h, 0, t) for h, t in tags.items()])
    seen, unique = {}, model.unique_on_key
    monkeypatch.setattr(model, "unique_on_key", lambda df, key: seen.setdefault(tuple(key), set()).update(r["block_height"] for r in df.collect()) or unique(df, key))
    counts = dict(map(tuple, model.build_relational_model(feed, scratch).collect()))
    assert counts["transactions"] == 3 and counts["inputs"] == 1 + 3 + 2 and counts["blocks"] == 4
    inputs = spark.read.parquet(f"{scratch}/inputs").select("tx_id", "input_index", "block_height").collect()
    assert sorted((r["input_index"], r["block_height"]) for r in inputs if r["tx_id"] == "0x" + b32(2, 0xC0).hex()) == [(0, 2), (1, 4), (2, 4)]
    assert set.union(*seen.values()) == {2, 4}
