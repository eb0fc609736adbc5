"""Repeated words and bytes against a brute-force search of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from utxolake.llm import passages
from utxolake.llm.substring_dedup import SuffixAutomaton, kept_digest, remove_repeated_words
from utxolake.llm.suffix_array_dedup import remove_repeated_bytes


def corpus(rng, letters, n=60):
    """Texts with shared passages in new surroundings, whole copies, edits and loops."""
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 3)))
    text = lambda k: " ".join(word() for _ in range(k))
    shared = [text(rng.randint(5, 40)) for _ in range(6)]
    out = ["", None, " ", "é", text(3000), "ab " * 70, "ab " * 60 + "c", "x\x0by\tz\n" * 9]
    for _ in range(n):
        out.append(" ".join(rng.choice([text(rng.randint(1, 25)), rng.choice(shared), rng.choice(shared)[3:-4]]) for _ in range(rng.randint(1, 5))))
    out += [out[-1], out[-1], out[-2] + " end", out[-3][:-9] + "é" + out[-3][-9:]]
    return out


def covered(tokens, width):
    """Which tokens of each sequence lie in a window that occurs twice."""
    seen = Counter(tuple(t[k : k + width]) for t in tokens for k in range(len(t) - width + 1))
    out = []
    for t in tokens:
        hit = [False] * len(t)
        for k in range(len(t) - width + 1):
            if seen[tuple(t[k : k + width])] > 1:
                hit[k : k + width] = [True] * width
        out.append(hit)
    return out


@pytest.mark.parametrize(("letters", "width", "common"), [("abcdefgh", 6, 200), ("ab", 9, 200), ("abcdefgh", 6, 4)])
def test_words(spark, documents, monkeypatch, letters, width, common):
    monkeypatch.setattr(passages, "COMMON_FROM", common)
    texts = corpus(random.Random(width), letters)
    tokens = [re.findall(rb"[^ \t-\r]+", (t or "").encode()) for t in texts]
    want = sorted((k, len(t), sum(h), hashlib.sha256(b" ".join(w for w, x in zip(t, h) if not x)).hexdigest()) for k, (t, h) in enumerate(zip(tokens, covered(tokens, width))))
    table = remove_repeated_words(documents(list(enumerate(texts))), width)
    got = kept_digest(table).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == want and sum(w[2] for w in want) > 100
    assert table.where("n_removed = 0 and source = 'web' and count = 7").join(documents(list(enumerate(texts))), ["doc_id", "text"]).count() > 0


def covered_again(tokens, width):
    """Which tokens of each sequence lie in a window that also starts earlier."""
    seen, out = set(), []
    for t in tokens:
        hit = [False] * len(t)
        for k in range(len(t) - width + 1):
            window = tuple(t[k : k + width])
            if window in seen:
                hit[k : k + width] = [True] * width
            seen.add(window)
        out.append(hit)
    return out


@pytest.mark.parametrize(("letters", "width"), [("abcdefgh", 6), ("ab", 9)])
def test_first_copy_of_words_stays(spark, documents, letters, width):
    texts = corpus(random.Random(width), letters)
    tokens = [(t or "").split() for t in texts]
    want = [(k, [w for w, x in zip(t, h) if not x]) for k, (t, h) in enumerate(zip(tokens, covered_again(tokens, width)))]
    got = remove_repeated_words(documents(list(enumerate(texts))), width, keep_first=True).collect()
    assert sorted((r["doc_id"], (r["text"] or "").split()) for r in got) == want


@pytest.mark.parametrize(("letters", "width"), [("abcdefgh", 25), ("ab", 40), ("aé", 120)])
def test_bytes(spark, documents, letters, width):
    texts = corpus(random.Random(width), letters)
    tokens = [(t or "").encode() for t in texts]
    want = []
    for k, (t, h) in enumerate(zip(tokens, covered(tokens, width))):
        spans = sum(x and not before for x, before in zip(h, [False, *h]))
        want.append((k, len(t), sum(h), spans, hashlib.sha256(bytes(b for b, x in zip(t, h) if not x)).hexdigest()))
    got = remove_repeated_bytes(documents(list(enumerate(texts))), width).drop("kept").collect()
    assert sorted(map(tuple, got)) == want and sum(w[2] for w in want) > 100


def test_first_copy_of_bytes_stays(spark, documents):
    texts = corpus(random.Random(25), "abcdefgh")
    tokens = [(t or "").encode() for t in texts]
    want = [(k, bytes(b for b, x in zip(t, h) if not x)) for k, (t, h) in enumerate(zip(tokens, covered_again(tokens, 25)))]
    got = remove_repeated_bytes(documents(list(enumerate(texts))), 25, keep_first=True).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in got) == want


def test_odd_rows(spark, documents):
    long = " ".join(map(str, range(50)))
    rows = [(1, long), (1, long), (None, long + " x"), (None, None), (2, "a b"), (2, "a c")]
    got = sorted((r["doc_id"] or 0, r["text"] or "", r["n_removed"]) for r in remove_repeated_words(documents(rows), 10).collect())
    assert got == [(0, "", 0), (0, " x", 50), (1, "", 50), (1, "", 50), (2, "a b", 0), (2, "a c", 0)]
    assert remove_repeated_words(documents([]), 10).count() == remove_repeated_bytes(documents([]), 10).count() == 0


def test_automaton():
    rng = random.Random(8)
    for _ in range(200):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 4))]
        seen = Counter(t[a:b] for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1))
        automaton = SuffixAutomaton(texts)
        for t in texts:
            want = [max((b - a for a in range(b) if seen[t[a:b]] > 1), default=0) for b in range(1, len(t) + 1)]
            assert list(automaton.repeated_endings(t)) == want


def test_line_breaks_stay(documents):
    """Only the repeated words go, not the layout around them."""
    shared = " ".join(f"w{k}" for k in range(12))
    texts = [f"def f():\n    return 1\n\n{shared}\n\tend  of it\n", f"other\n{shared}"]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_words(documents(list(enumerate(texts))), 10).collect()}
    assert got == {0: "def f():\n    return 1\n\n\n\tend  of it\n", 1: "other\n"}
