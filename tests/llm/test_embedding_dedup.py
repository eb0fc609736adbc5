"""Links between vectors against the full product, with one cell and with many."""

import numpy as np
import pytest
from test_ngram_join import reach

from utxolake.llm.embedding_dedup import Cells, near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links int"


def table(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], 1) for k, v in vectors], SCHEMA).repartition(3)


def close_groups(rng, rows, size=32):
    base = rng.normal(size=(rows // 4, size))
    out = base[rng.integers(0, len(base), rows)] + rng.normal(size=(rows, size)) * rng.choice([0, 0.1, 0.3, 0.35, 1], (rows, 1))
    return out.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("cells", [Cells(), Cells(fitted=150, rows=100, block=40), Cells(rows=15)])
def test_against_the_full_product(spark, cells):
    vectors = close_groups(np.random.default_rng(2), 600)
    vectors[:40] = vectors[40]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    ids = np.random.default_rng(3).permutation(5000)[: len(vectors)].tolist()
    got = {r["vec_id"]: r for r in near_vectors(table(spark, list(zip(ids, vectors))), 0.9, cells).collect()}
    assert {k: r["n_links"] for k, r in got.items()} == dict(zip(ids, near.sum(axis=1).tolist())) and near.sum() > 1000
    own = reach(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    assert {k: r["component_id"] for k, r in got.items()} == own
    assert all(r["kept"] == (k == r["component_id"]) for k, r in got.items())


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [0, 0]), (4, [1, None]), (5, [float("nan"), 1]), (6, [float("inf"), 1]), (7, [1e-30, 0]), (8, [1e30, 1e29]),
            (9, [1, 0, 0]), (9, [1, 0, 0]), (None, [1, 0, 0.01]), (None, [0, 1, 0]), (12, [0, 1, 0.01])]
    got = sorted((r["vec_id"] or 0, r["n_links"], r["kept"]) for r in near_vectors(table(spark, rows)).collect())
    assert got == [(0, 1, False), (0, 2, False), *((k, 0, True) for k in range(1, 7)), (7, 1, True), (8, 1, False), (9, 2, True), (9, 2, True), (12, 1, True)]
    assert near_vectors(table(spark, [])).count() == 0
