"""Likeness of fingerprints against the exact similarity, and the edited texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from utxolake.llm.fingerprints import SAMPLES, edited_fingerprints, fingerprints, likeness


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_the_generalised_jaccard_similarity():
    rng = random.Random(1)
    pairs = []
    for pair in range(400):
        words = [f"{pair}w{rng.randint(0, 60)}" for _ in range(200)]
        other = [w if rng.random() < 0.7 else rng.choice(words) for w in words] + [f"x{pair}"] * rng.randint(0, 80)
        pairs.append((" ".join(words), " ".join(other)))
    a, b = (fingerprints(pa.array([p[k] for p in pairs])) for k in (0, 1))
    errors = likeness(a, b) - np.array([similarity(*p) for p in pairs])
    assert abs(errors.mean()) < 0.02 and errors.std() < 1.3 * 0.5 / SAMPLES**0.5
    assert (fingerprints(pa.array(["", " ", None])) == 0).all()
    assert (fingerprints(pa.array(["b A a", "a\nB  a"])) == fingerprints(pa.array(["a a b"] * 2))).all()


def expected(texts):
    out = []
    for k, t in enumerate(texts):
        after = texts[(k + 1) % len(texts)]
        out.append(t[: len(t) - len(t) // 2] + after[: len(t) // 2])
    return [hashlib.sha256(e.encode()).hexdigest() for e in out]


def test_edited_texts(documents):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aé🙂 ") for _ in range(rng.choice([0, 1, 7, 300]))) for _ in range(500)]
    ids = sorted(rng.sample(range(-900, 9000), 500))
    rows = [(i, t or None) for i, t in zip(ids, texts)]
    got = edited_fingerprints(documents(rng.sample(rows, 500))).collect()
    assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got) == [(i, len(t), e) for i, t, e in zip(ids, texts, expected(texts))]
    prints = {r["doc_id"]: r["fingerprint"] for r in got}
    same = lambda a, b: np.mean([a[k : k + 3] == b[k : k + 3] for k in range(0, len(a), 3)])
    for r in got:
        after = ids[(ids.index(r["doc_id"]) + 1) % len(ids)]
        assert r["near_edited"] == same(r["fingerprint"], r["edited_fingerprint"]) and r["near_next"] == same(r["fingerprint"], prints[after])


def test_odd_rows(documents):
    assert edited_fingerprints(documents([])).count() == 0
    one = edited_fingerprints(documents([(3, "abcd")])).first()
    assert (one["edited_sha256"], one["near_next"]) == (*expected(["abcd"]), 1)
    rows = [(None, "x y"), (1, "a"), (1, "a"), (1, "b c " * 99_999)]
    got = edited_fingerprints(documents(rows)).collect()
    assert Counter(r["doc_id"] for r in got) == {None: 1, 1: 3}
