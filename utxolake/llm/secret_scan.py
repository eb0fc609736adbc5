"""Finds secrets in texts: known formats, and values that are hard to guess where a credential is expected.

How hard a value is to guess is the cost of its cheapest reading: it is cut into words, dates, repeats, keyboard walks and single
characters so that the guesses an attacker needs for all pieces together are fewest. Costs are in bits, so they add up along the
value, and the best way to each position follows from the best ways to earlier ones. "letmein2024" is cheap, "x7Kq!v9z" is not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A name that announces a credential, and its value. Looking at the first letter alone rules out most places quickly.
ASSIGNED = re.compile(r"""(?=[past])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_LENGTH = 8
#: Formats that need no name beside them.
FORMATS = {"access": re.compile("AKIA[A-Z0-9]{12,}"), "hex": re.compile("[0-9a-f]{32,}")}
#: More names, and values of any characters: these count only if the value is hard to guess.
EXPECTED = re.compile(
    r"""(?=[pstcba])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|(?:api|access|private|signing|auth)[ _-]?key)["'`\]]{0,2}\s{0,4}(?::=|=>|[:=])\s{0,4}["'`]?([^\s"'`<>]{6,})""", re.I | re.A)
#: A value is hard to guess from this many bits on, if they are also this share of what random characters would have.
HARD_BITS, HARD_SHARE = 36.0, 0.7

#: Passwords that are tried first, besides the words of the corpus.
COMMON_PASSWORDS = ("password", "admin", "root", "welcome", "letmein", "changeme", "default", "secret", "login", "guest", "test", "example", "monkey", "dragon", "master")
#: Characters that stand for letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
#: Keys by row; each row lies half a key further to the right. The alphabet is a board of its own.
BOARDS = (("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"), ("abcdefghijklmnopqrstuvwxyz",))
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:[12]\d|3[01]|0?[1-9])|(?:[12]\d|3[01]|0?[1-9])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d|(?:19|20)\d\d")
LONGEST_WORD, LONGEST_UNIT = 24, 8

_KINDS = ("assign", "access", "hex", "guess")
_KEYS = [{key: (2 * x + y, y) for y, row in enumerate(board) for x, key in enumerate(row)} for board in BOARDS]
_SPAN = "array<struct<kind: string, start: int, end: int, bits: double>>"


def common_words(documents: DataFrame, most: int = 20_000) -> dict[str, int]:
    """The ``most`` most frequent words of three to ``LONGEST_WORD`` small letters in all texts, with their rank from 1."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit("[a-z]{3,}"), F.lit(0))).alias("word")).where(F.length("word") <= LONGEST_WORD)
    # Each of a few groups is cut to its own first words, so that few rows are left for the driver to merge.
    group = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(16))).orderBy(F.desc("count"), "word")
    counted = words.groupBy("word").count().withColumn("place", F.row_number().over(group)).where(F.col("place") <= most)
    top = counted.orderBy(F.desc("count"), "word").limit(most).select("word").collect()
    return {r.word: rank for rank, r in enumerate(top, 1)}


def _alphabet(value: str) -> int:
    """Number of characters that a random value with characters like these is made of."""
    kinds = (r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9\x80-\U0010ffff]", 33), (r"[\x80-\U0010ffff]", 100)
    return sum(size for kind, size in kinds if re.search(kind, value)) or 1


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[tuple[int, int, float]]:
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(LOOKALIKES)
    for start in range(len(value)):
        for end in range(start + 3, min(start + LONGEST_WORD, len(value)) + 1):
            rank = ranks.get(lower[start:end]) or ranks.get(plain[start:end])
            if rank:
                written = value[start:end]
                capitals = 0 if written == lower[start:end] else 1 if written[1:] == lower[start + 1 : end] or written.isupper() else end - start
                yield start, end, log2(rank + 1) + capitals + sum(a != b for a, b in zip(lower[start:end], plain[start:end]))


def _dates(value: str) -> Iterator[tuple[int, int, float]]:
    for start, first in enumerate(value):
        found = first.isdigit() and DATE.match(value, start)
        if found:
            yield start, found.end(), log2(200) if len(found[0]) == 4 else log2(200 * 366) + 2


def _repeats(value: str, character: float) -> Iterator[tuple[int, int, float]]:
    """A unit of up to ``LONGEST_UNIT`` characters and all its copies after it."""
    for unit in range(1, min(LONGEST_UNIT, len(value) // 2) + 1):
        equal = 0
        for start in range(len(value) - unit - 1, -1, -1):
            equal = equal + 1 if value[start] == value[start + unit] else 0
            copies = equal // unit + 1
            if copies > 1 and copies * unit > 2:
                yield start, start + copies * unit, unit * character + log2(copies)


def _walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Three or more keys where each lies next to the one before; a change of direction costs extra."""
    lower = value.lower()
    for keys in _KEYS:
        start = 0
        while start < len(value):
            end, turns, last = start + 1, 0, None
            while end < len(lower) and lower[end] in keys and lower[end - 1] in keys:
                (x, y), (u, v) = keys[lower[end - 1]], keys[lower[end]]
                if abs(u - x) > 2 or abs(v - y) > 1 or (u, v) == (x, y):
                    break
                turns += last is not None and (u - x, v - y) != last
                last, end = (u - x, v - y), end + 1
            if end - start > 2:
                yield start, end, log2(len(keys) * (end - start)) + 3 * (turns + 1)
            start = max(end - 1, start + 1)


def guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Bits of the cheapest reading of ``value``; the work grows with its length."""
    character = log2(_alphabet(value))
    pieces: dict[int, list[tuple[int, float]]] = {}
    for found in (_words(value, ranks), _dates(value), _repeats(value, character), _walks(value)):
        for start, end, bits in found:
            pieces.setdefault(end, []).append((start, bits + 1))
    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(min([best[end - 1] + character, *(best[start] + bits for start, bits in pieces.get(end, ()))]))
    return best[-1]


def is_hard(value: str, bits: float) -> bool:
    return bits >= HARD_BITS and bits >= HARD_SHARE * len(value) * log2(_alphabet(value))


def secrets_in(text: str, ranks: Mapping[str, int], bits_of=guess_bits) -> list[tuple[str, int, int, float | None]]:
    """``kind, start, end, bits`` of each secret, by start and then kind; see ``find_secrets``."""
    found = [(kind, m.start(), m.end(), None) for kind, pattern in FORMATS.items() for m in pattern.finditer(text)]
    if ":" in text or "=" in text:  # one of them stands between every name and its value
        found += _named(text, ranks, bits_of, sorted((start, end) for _, start, end, _ in found))
    return sorted(found, key=lambda s: (s[1], _KINDS.index(s[0])))


def _named(text: str, ranks: Mapping[str, int], bits_of, known: list[tuple[int, int]]) -> list[tuple[str, int, int, float]]:
    """Values beside a credential's name; those of any characters only where nothing else is found."""
    found = [("assign", m.start(), m.end(), bits_of(m[2], ranks)) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    known = sorted(known + [(start, end) for _, start, end, _ in found])
    at = 0
    for m in EXPECTED.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if not any(start < m.end() for start, _ in known[at : at + 1]):
            bits = bits_of(m[1], ranks)
            if is_hard(m[1], bits):
                found.append(("guess", m.start(), m.end(), bits))
    return found


def find_secrets(documents: DataFrame, words: Mapping[str, int]) -> DataFrame:
    """Adds ``secrets`` to each row: an array of ``kind, start, end, bits``, by start and then kind.

    ``assign`` is a credential's name with a value of 8 plain characters or more, ``access`` an access key id, ``hex`` a run of 32
    or more hex digits, and ``guess`` a name with any other value that is hard to guess. ``bits`` tells how hard the
    value beside a name is to guess, where ``words`` gives the rank of frequent words. Places are code points, ``end`` is
    exclusive. A null or empty text has no secrets. An older column ``secrets`` is replaced, all others stay.
    """
    ranks = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)}
    ranks = documents.sparkSession.sparkContext.broadcast({**words, **ranks})

    @F.pandas_udf(_SPAN)
    def secrets(texts: pd.Series) -> pd.Series:
        bits_of = lru_cache(100_000)(lambda value: guess_bits(value, ranks.value))
        names = ("kind", "start", "end", "bits")
        return pd.Series([[dict(zip(names, s)) for s in secrets_in(text or "", ranks.value, lambda value, _: bits_of(value))] for text in texts])

    return documents.withColumn("secrets", secrets("text"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
