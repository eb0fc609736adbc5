import numpy as np
import pytest
from pyspark.sql import functions as F

from utxolake.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score int, window string"


def _expected(rows, every, k=5, percent=80):
    best = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            best[i] = min(best.get(i, (label, vector)), (label, vector))
    steps = {i: [int(np.floor(np.clip(x, -16384, 16384) * 256)) for x in v] for i, (_, v) in best.items()}
    out = set()
    for anchor in (i for i in best if i % every == 0):
        score = {i: sum(a * b for a, b in zip(steps[anchor], v)) for i, v in steps.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if best[i][0] == best[anchor][0] and i != anchor][:k]:
            near = [i for i in order if best[i][0] != best[anchor][0] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(anchor, p, r + 1, n, score[p], score[n]) for r, n in enumerate(near[:k])}
    return out


def _found(spark, rows, every):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    found = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ROWS, 60])
def test_equals_a_plain_ranking(spark, monkeypatch, block):
    """Vectors in tight groups with many equal ones, so that scores tie and lists end early."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", max(block // 6, 5))
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 4))
    rows = [(i, int(random.integers(3)), (centres[random.integers(6)] + np.round(random.normal(size=4) * 0.1, 1)).tolist()) for i in range(300)]
    expected = _expected(rows, 7)
    assert len(expected) > 300
    assert _found(spark, rows, 7) == expected


def test_lists_are_left_early():
    """One row stands out in every dimension, so the others need not be scored."""
    vectors = np.zeros((5000, 3))
    vectors[:, :] = np.arange(5000)[:, None] % 7
    vectors[11:15] = 900
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, int), vectors)
    scored = []
    lists.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda self, at: scored.append(np.size(at)) or np.ndarray.__getitem__(self, at)})(vectors.shape, buffer=vectors.copy())
    (found,) = lists.best(np.ones(3), np.ones(5000, bool), [(0, 10_000)], 2)
    assert found[0].tolist() == [11, 12] and max(scored) < 100


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 1.0]), (0, 2, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 1, [1e300, 0.0]), (3, 2, [1.0]), (4, 2, [0.9, 1.0, 5.0]), (5, 2, []),
            (6, None, [1.0, 1.0]), (7, 2, None), (None, 2, [1.0, 1.0]), (8, 2, [1.0, None]), (9, 2, [1.0, float("nan")]), (10, 2, [float("inf"), 1.0]),
            (20, 2, [0.0, 0.0]), (30, 1, [-1.0, 2.0]), (30, 1, [-1.0, 2.0])]
    found = _found(spark, rows, 10)
    assert found == {tuple(r) for r in _expected(rows, 10)}
    assert (0, 1, 1, 4, 131072, 124416) in found
    assert _found(spark, [], 10) == set() and _found(spark, [(1, 1, [1.0])], 10) == set()
