"""Links and components against a comparison of all pairs."""

import os
import random
import re
import uuid

import pandas as pd
import pyarrow as pa
import pytest

from utxolake.llm import ngram_join, passages
from utxolake.llm.ngram_join import with_components
from utxolake.llm.text import pieces
from utxolake.operators.graph import components


def reach(nodes, links):
    """The smallest node that each node reaches."""
    own = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(own[a], own[b])
            changed |= own[a] != low or own[b] != low
            own[a] = own[b] = low
    return own


def brute_force(texts, n, percent):
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    own = reach(sets, links)
    return sorted((k, len(sets[k]), own[k]) for k in sets), links


def near_copies(rng, n_groups=12):
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(2))
    texts = ["", None, " ", "one", "One", "one two", "ONE  two", "É x", "é x", "a b a b a b a b", "a b a b a b"]
    line = [word() for _ in range(12)]
    for _ in range(n_groups):
        base = [word() for _ in range(rng.randint(4, 150))] + line
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize(("n", "percent", "common"), [(3, 90, 200), (5, 80, 3), (2, 50, 200)])
def test_all_links_count(spark, documents, monkeypatch, n, percent, common):
    monkeypatch.setattr(passages, "COMMON_FROM", common)
    texts = near_copies(random.Random(n))
    want, links = brute_force(texts, n, percent)
    got = with_components(documents(list(texts.items())), n, percent)
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect())) == want
    assert len(links) > 30 and got.where("source = 'web' and count = 7").count() == len(want)


def test_odd_rows(documents):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, None), (7, "A b C d"), (9, "x " * 100_000)]
    got = sorted(((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in with_components(documents(rows), 3, 90).collect()), key=str)
    assert got == [(0, 0, None), (0, 0, None), (5, 2, 5), (5, 2, 5), (7, 2, 5), (9, 1, 9)]
    assert with_components(documents([])).count() == 0


def test_components(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 5000), 600)
    links = [(nodes[k], nodes[k + 1]) for k in range(0, 300) if k % 37] + [tuple(rng.sample(nodes[300:], 2)) for _ in range(150)] + [(nodes[0], nodes[0])]
    own = reach(nodes, links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "high long, low long")).collect()))
    assert got == {n: own[n] for link in links for n in link if link[0] != link[1]}


@pytest.mark.parametrize("block", [300, 1 << 19])
def test_a_row_travels_once_for_its_cluster(spark, documents, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "_BLOCK", block)
    texts = near_copies(random.Random(8))
    got = with_components(documents(list(texts.items())), 3, 80).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 3, 80)[0]
    row = lambda k: {"id": k, "mark": 0, "size": 100}
    pairs = [(row(a), row(b)) for first in (0, 20) for b in range(first, first + 20) for a in range(b + 1, first + 20)]
    placed = ngram_join._in_blocks(spark.createDataFrame(pairs, "a struct<id: long, mark: int, size: int>, b struct<id: long, mark: int, size: int>")).collect()
    sent = {(r["block"], end["id"]) for r in placed for end in (r["a"], r["b"])}
    assert len(placed) == len(pairs) and (len(sent) == 40 if block > 4000 else 40 < len(sent) < 2 * len(pairs))


def test_no_block_grows_with_its_cluster(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_BLOCK", 1000)
    row = lambda k: {"id": k, "mark": 0, "size": 50}
    pairs = [(row(a), row(b)) for b in range(400) for a in range(b + 1, min(b + 40, 400))]
    placed = ngram_join._in_blocks(spark.createDataFrame(pairs, "a struct<id: long, mark: int, size: int>, b struct<id: long, mark: int, size: int>")).collect()
    held = {}
    for r in placed:
        held.setdefault(r["block"], set()).update((r["a"]["id"], r["b"]["id"]))
    assert len(placed) == len(pairs) and max(map(len, held.values())) * 50 < 4 * 1000


def test_class_counts_bound_overlaps_of_texts_of_any_length():
    """Bounds hold for every pair and rule out long texts that have little in common. The texts are made up."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(5000)], k=n)) for n in (1, 40, 900, 1100, 6000, 7000, 9000)]
    texts += [texts[4] + " more words", ""]
    grams, offsets = ngram_join.gram_sets(next(pieces(pa.array(texts))), 3)
    sets = [set(grams[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    counts = [*ngram_join._class_counts(grams, offsets), b""]
    both = [(i, j) for i in range(len(counts)) for j in range(len(counts))]
    most = ngram_join._most_overlap.func(*(pd.Series([counts[p[k]] for p in both]) for k in (0, 1)))
    most = dict(zip(both, most))
    assert all(most[i, j] >= len(sets[i] & sets[j]) for i, j in both if max(i, j) < len(sets))
    assert most[4, 5] < 0.8 * len(sets[4]) and most[4, len(sets)] > len(sets[4])


def test_near_copies_of_near_copies(documents, monkeypatch):
    """All links count, and copies too far apart for one are not all paired with each other. The texts are made up."""
    rng, texts, counts, unsettled = random.Random(5), [], [], ngram_join._unsettled

    def changed(text, times, kinds=10**6):
        copy = list(text)
        for at in rng.sample(range(len(text)), times):
            copy[at] = f"x{rng.randrange(kinds)}"
        return copy

    texts += [changed([f"w{k}" for k in range(150)], rng.randint(1, 20), 300) for _ in range(500)]
    for group in range(30):
        first = [f"g{group}w{k}" for k in range(150)]
        second = changed(first, 2)
        texts += [first, second, changed(second, 2), *(first[at : at + 12] for at in range(0, 140, 20))]

    def counted(placed, percent):
        pairs = unsettled(placed, percent)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "_unsettled", counted)
    texts = dict(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    got = with_components(documents(list(texts.items())), 3, 90).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 3, 90)[0]
    assert counts[0] < 5 * len(texts)


def test_only_the_result_stays_on_disk(spark, documents, monkeypatch, scratch):
    monkeypatch.setattr("utxolake.sources.staging.run_dir", lambda _, name: f"{scratch}/{name}-{uuid.uuid4().hex}")
    links = ngram_join.link_documents(documents([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")]), 2, 80)
    assert [name.split("-")[0] for name in os.listdir(scratch)] == ["link_documents"]
    assert sorted((r["id"], r["component"]) for r in links.collect()) == [(1, 1), (2, 1), (3, 3)]
