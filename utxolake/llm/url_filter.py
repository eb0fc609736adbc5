"""Allow and block rules for page addresses, all matched at once by a bit-parallel automaton.

Every rule becomes wildcard patterns over ``host + path``. All patterns lie side by side in the bits
of a few 64-bit words: one bit for each number of characters matched so far. A character then moves
all patterns on by one shift and two masks (Shift-And with self-loops for wildcards), for a whole
Arrow batch of addresses together. An address is read only as far as a pattern can still change.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


class Automaton:
    """Patterns of plain characters, ``*`` (any run without a slash) and ``**`` (any run).

    ``first_match`` gives, for each text, the position of the first pattern that fits the whole text.
    """

    def __init__(self, patterns: Sequence[str]):
        steps: list[int] = []  # the byte that leads to each state; -1 for a pattern's first state
        loops: list[int] = []  # 0: none, 1: any byte but a slash, 2: any byte
        finals = []
        for pattern in patterns:
            steps.append(-1)
            loops.append(0)
            for k, part in enumerate(pattern.split("*")):
                if k:
                    loops[-1] += 1
                for byte in part.encode():
                    steps.append(byte)
                    loops.append(0)
            finals.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        bits = lambda chosen: np.packbits(
            np.pad(np.asarray(chosen, bool), (0, self.words * 64 - len(steps))), bitorder="little").view(np.uint64)
        states, kinds = np.array(steps), np.array(loops)
        self.step = np.stack([bits(states == byte) for byte in range(256)])
        self.loop = np.stack([bits((kinds >= 2) | ((kinds == 1) & (byte != ord("/")))) for byte in range(256)])
        self.start = bits(states == -1)
        at_end = np.isin(np.arange(len(steps)), finals)
        self.final, self.settled = bits(at_end), bits(at_end & (kinds >= 2))
        self.pattern_of = np.full(self.words * 64, -1)
        self.pattern_of[finals] = np.arange(len(finals))

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.concatenate([[0], np.cumsum(lengths)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        reached = np.tile(self.start, (len(texts), 1))
        live, at = np.flatnonzero(lengths), 0
        while len(live):
            byte, now = data[begins[live] + at], reached[live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (moved & self.step[byte]) | (now & self.loop[byte])
            reached[live] = now
            at += 1
            live = live[(lengths[live] > at) & (now & ~self.settled).any(axis=1)]
        return self._lowest(reached & self.final)

    def _lowest(self, found: np.ndarray) -> np.ndarray:
        word = (found != 0).argmax(axis=1)
        bits = found[np.arange(len(found)), word]
        lowest = bits & (~bits + np.uint64(1))
        place = np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64)
        return np.where(bits != 0, self.pattern_of[word * 64 + place], -1)


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row; columns of these names are replaced.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; the path runs
    on to ``?``, ``#`` or the end. Both are empty for an address that is null or has no ``://``. The rule
    with the longest host and path wins; without one, ``rule`` is null and ``default`` is the verdict.
    """
    ordered = sorted(rules, key=lambda r: -len(r.name.encode()))
    automaton = Automaton([p for rule in ordered for p in rule.patterns()])

    @F.pandas_udf("int")
    def rule_number(address: pd.Series) -> pd.Series:
        found = automaton.first_match([x.encode() for x in address])
        return pd.Series(np.where(found < 0, 0, found // 2 + 1))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    names = F.array(F.lit(None).cast("string"), *[F.lit(r.name) for r in ordered])
    verdicts = F.array(F.lit(default), *[F.lit(r.verdict) for r in ordered])
    number = rule_number(F.concat("host", "path")) + 1
    return (
        pages.withColumns({"host": F.translate(part("://([^/?#]*)"), upper, lower), "path": part("://[^/?#]*([^?#]*)")})
        .withColumn("rule", number)
        .withColumns({"rule": F.element_at(names, F.col("rule")), "verdict": F.element_at(verdicts, F.col("rule"))})
    )
