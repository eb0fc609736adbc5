"""Token ids against the tokenizer itself, and packing plans by their own rules."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from utxolake.llm import packing


def test_ids_equal_those_of_the_whole_text(tokenizer, spark, data_dir):
    plain = Tokenizer.from_file(tokenizer)
    texts = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(80).collect()]
    texts += ["", " ", "İstanbul ΣΑΣ! été it's WE'LL o'clock 1234½ ª µ x\x0by\x85z", "日本語 テスト… 🙂🙂 a_b <|endoftext|> ß", "'sa''re 's"]
    known = packing.WordIds(tokenizer)
    assert known.plain
    for text in texts:
        assert np.frombuffer(known.of(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def item_by_item(counts, size):
    """Sequences that best-fit decreasing opens when it places one piece after another."""
    free = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [x for x in free if x >= length]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else size) - length)
    return len(free)


def test_plan_places_every_piece_once():
    rng = random.Random(5)
    for _ in range(60):
        size = rng.randint(1, 60)
        counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, size + 1), rng.randint(1, size))}
        used, seen = {}, {}
        for s in packing.plan(counts, size):
            n = min([counts[s.length], *(t.rank for t in packing.plan(counts, size) if t.length == s.length and t.rank > s.rank)]) - s.rank
            seen[s.length] = seen.get(s.length, 0) + n
            for k in range(n):
                used.setdefault(s.sequence + k // s.each, []).append((s.offset + k % s.each * s.length, s.length))
        assert seen == counts
        for places in used.values():
            places.sort()
            ends = [0, *(a + n for a, n in places)]
            assert [a for a, _ in places] == ends[:-1] and ends[-1] <= size
        assert len(used) == max(used) + 1 == item_by_item(counts, size)


def test_packed_documents(spark, documents, tokenizer, monkeypatch):
    monkeypatch.setattr(packing.ranked, "__defaults__", (7,))
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choice("ab") for _ in range(rng.choice([3, 3, 9, 40])))) for k in range(300)] + [(900, None), (900, None), (None, ""), (901, "a b " * 500)]
    got = packing.pack_documents(documents(rows), tokenizer, 32).collect()
    places = {}
    for r in got:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for p in places.values():
        p.sort()
        assert [a for a, _ in p] == [0, *np.cumsum([n for _, n in p])[:-1]] and sum(p[-1]) <= 32
    long = sorted((r["piece"], r["start"], r["length"]) for r in got if r["doc_id"] == 901)
    assert [s for _, s, _ in long] == [32 * k for k in range(len(long))] and sum(n for *_, n in long) == 1001
    assert {(r["length"], r["ids_crc32"]) for r in got if r["doc_id"] in (900, None)} == {(1, zlib.crc32(b"\1\0\0\0"))}
    assert packing.pack_documents(documents([]), tokenizer).count() == 0
