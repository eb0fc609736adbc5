"""Counts, means and order of the mixed copies."""

from collections import Counter

from pyspark.sql import functions as F

from utxolake.llm import mixing


def test_sources_reach_their_weights(spark, documents):
    rows = [(k, "abcd" * 5, "big" if k % 10 else "small") for k in range(6000)] + [(k, "é" * 20, None) for k in range(6000, 6300)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    got = mixing.mix(documents(rows), weights).collect()
    assert [mixing.mix(documents(rows), weights).count()] == [len(got)]
    share = Counter(r["source"] for r in got)
    assert abs(len(got) / 6300 - 1) < 0.05
    assert abs(share["small"] / len(got) - 0.5) < 0.03 and abs(share[None] / len(got) - 0.25) < 0.03
    copies = Counter(r["doc_id"] for r in got)
    assert all(sorted(r["copy"] for r in got if r["doc_id"] == d) == list(range(copies[d])) for d in list(copies)[:20])
    ids = [r["doc_id"] for r in got]
    assert 0.45 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.55


def test_counts_follow_a_poisson_distribution(spark, documents):
    for rate, spread in ((0.4, 0.4), (3.0, 3.0), (90.5, 90.5)):
        rows = [(k, "a", "one") for k in range(4000)] + [(-1, "a" * int(4000 * rate * 9), "other")]
        weights = spark.createDataFrame([("one", rate * 4000), ("other", 4000 + len(rows[-1][1]) - rate * 4000)], "source string, weight double")
        counts = mixing.mix(documents(rows), weights).where("source = 'one'").groupBy("doc_id").count()
        n, total, squares = counts.agg(F.count("*"), F.sum("count"), F.sum(F.col("count") ** 2)).first()
        mean = total / 4000
        assert abs(mean / rate - 1) < 0.08 and abs((squares / 4000 - mean**2) / spread - 1) < 0.15


def test_odd_rows(spark, documents):
    table = documents([(1, None, "a"), (1, None, "a"), (None, "", None), (2, "x", "b")])
    got = Counter(r["doc_id"] for r in mixing.mix(table, mixing.tempered_weights(table)).collect())
    assert got[1] % 2 == 0
    assert mixing.mix(documents([]), mixing.tempered_weights(documents([]))).count() == 0
