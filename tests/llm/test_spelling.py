import random
import re
from collections import Counter

import pytest

from utxolake.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts, ratio=10):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), counts[w], len(near[w]), counts[form[w]] if w in form else None) for w in counts}


def _found(df):
    rows = df.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("block", [spelling.BLOCK_LETTERS, 40])
def test_all_single_edits_are_found(spark, monkeypatch, block):
    """Made-up words over few letters, so that nearly all have neighbours; small blocks meet pairwise."""
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)
    pick = random.Random(3)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(1, 7))) for _ in range(400)}
    counts = {w: int(10 ** pick.uniform(0, 5)) for w in words}
    counts |= {"€uro": 5, "euro": 60, "x" * 5000: 2, "x" * 4999: 30}
    df = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, near int").repartition(5)
    assert _found(spelling.spelling_variants(df)) == _expected(counts)


def test_forms_lead_to_the_last_word(spark):
    chain = {"aaaaaaa": 1, "aaaaaab": 10, "aaaaabb": 100, "aaaabbb": 1000, "aaabbbb": 10_000, "aabbbbb": 100_000}
    rows = {r.word: r.root for r in spelling.spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert set(rows.values()) == {"aabbbbb"}


def test_words_of_texts(spark, documents):
    texts = ["Größere GRÖßERE größere straße", None, "", "don't-Because because BECAUSE1because", "Éclaire éclaire éclaire", "w" * 300_000 + " x"] * 2
    rows = [(i, t) for i, t in enumerate(texts)]
    counts = Counter()
    for _, t in rows:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert {(r.word, r.n) for r in spelling.word_counts(documents(rows)).collect()} == {(w, n) for w, n in counts.items() if n >= 2}


def test_odd_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    rows = [("colours", 2), ("colours", 3), (None, 9), ("", 4), ("a", 4), ("colour", 50)]
    found = _found(spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")))
    assert found == _expected({"colours": 5, "": 4, "a": 4, "colour": 50})
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"), ratio=1)
