"""Removes long runs of words that also stand elsewhere in the corpus, with suffix automata.

The reference is the corpus itself, cut into shards that hold the passages of some anchors (see ``passages``). The
passages of an anchor make one automaton. Streaming them over it gives the longest ending that occurs a second
time at each word, and endings of the threshold or more are removed. A shard's automata meet only
passages that can match them, so the work grows with the corpus and not with its square.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.llm.passages import Windows, merged, repeated_spans, span_arrays, with_spans

_WORD = re.compile(rb"[^ \t-\r]+")


class SuffixAutomaton:
    """All stretches of some sequences, each as a path from state 0, and where they occur more than once."""

    def __init__(self, sequences: Sequence[Sequence]):
        self.moves: list[dict] = [{}]
        self.links, self.lengths, self.seen = [-1], [0], [0]
        for sequence in sequences:
            self.put(sequence)
        self._count()

    def put(self, sequence: Sequence) -> None:
        """Adds a sequence for ``known_endings``; ``repeated_endings`` tells only of those given at the start."""
        last = 0
        for token in sequence:
            last = self._add(last, token)

    def _add(self, last: int, token: object) -> int:
        moves, links, lengths = self.moves, self.links, self.lengths
        following = moves[last].get(token)
        if following is not None and lengths[following] == lengths[last] + 1:
            self.seen[following] += 1
            return following
        state = None
        if following is None:
            state = self._state({}, lengths[last] + 1, 1)
            at = last
            while at >= 0 and token not in moves[at]:
                moves[at][token] = state
                at = links[at]
            if at < 0:
                links[state] = 0
                return state
        else:
            at = last
        old = moves[at][token]
        if lengths[old] == lengths[at] + 1:
            links[state] = old
            return state
        split = self._state(dict(moves[old]), lengths[at] + 1, 0)
        links[split] = links[old]
        links[old] = split
        while at >= 0 and moves[at].get(token) == old:
            moves[at][token] = split
            at = links[at]
        if state is None:
            self.seen[split] += 1
            return split
        links[state] = split
        return state

    def _state(self, moves: dict, length: int, seen: int) -> int:
        self.moves.append(moves)
        self.links.append(0)
        self.lengths.append(length)
        self.seen.append(seen)
        return len(self.moves) - 1

    def _count(self) -> None:
        order = sorted(range(1, len(self.links)), key=self.lengths.__getitem__)
        for state in reversed(order):
            self.seen[self.links[state]] += self.seen[state]
        self.repeated = [0] * len(self.links)
        for state in order:
            self.repeated[state] = self.lengths[state] if self.seen[state] > 1 else self.repeated[self.links[state]]

    def repeated_endings(self, sequence: Sequence) -> Iterator[int]:
        """For a sequence that was put in: the length of the longest ending, at each token, that occurs twice or more."""
        state = 0
        for token in sequence:
            state = self.moves[state][token]
            yield self.repeated[state]

    def known_endings(self, sequence: Sequence) -> Iterator[int]:
        """For any sequence: the length of the longest ending, at each token, that stands in a sequence put in."""
        state = length = 0
        for token in sequence:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in self.moves[state]:
                state, length = self.moves[state][token], length + 1
            yield length


def shared_words(width: int, keep_first: bool = False):
    """Compares the passages of each anchor: byte ranges of ``width`` words or more that occur twice among them.

    With ``keep_first``, those that occur in an earlier passage.
    """

    def compare(groups: list[list[bytes]]) -> list[list[list[tuple[int, int]]]]:
        return [_shared(passages, width, keep_first) for passages in groups]

    return compare


def _shared(passages: list[bytes], width: int, keep_first: bool) -> list[list[tuple[int, int]]]:
    tokens = [p.split() for p in passages]
    automaton = SuffixAutomaton([] if keep_first else tokens)
    found = []
    for passage, own in zip(passages, tokens):
        spans: list[list[int]] = []
        for k, length in enumerate(automaton.known_endings(own) if keep_first else automaton.repeated_endings(own)):
            if length >= width:
                if spans and k - length < spans[-1][1]:
                    spans[-1] = [min(spans[-1][0], k - length + 1), k + 1]
                else:
                    spans.append([k - length + 1, k + 1])
        if keep_first:
            automaton.put(own)
        places = [m.span() for m in _WORD.finditer(passage)] if spans else []
        found.append([(places[a][0], places[b - 1][1]) for a, b in spans])
    return found


def repeated_words(documents: DataFrame, width: int, keep_first: bool = False) -> DataFrame:
    """Byte ranges of words in runs of ``width`` or more words that also start elsewhere in the corpus, or earlier with ``keep_first``."""
    return repeated_spans(documents, Windows(width, max(1, min(8, width // 3)), True), shared_words(width, keep_first), keep_first)


def _cut(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int]:
    """What stands outside all spans, with its spaces and line breaks, and the number of words removed."""
    if spans is None:
        return text, 0
    kept, removed, at = [], 0, 0
    for a, b in zip(*(x.tolist() for x in merged(spans))):
        kept.append(text[at:a])
        removed += len(text[a:b].split())
        at = b
    return b"".join([*kept, text[at:]]), removed


def remove_repeated_words(documents: DataFrame, width: int = 35, keep_first: bool = False) -> DataFrame:
    """Takes out of ``text`` every word covered by ``width`` words that also start anywhere else.

    All copies go, also within one document; with ``keep_first`` the one with the lowest ``doc_id``, and there the first,
    stays. A missing ``doc_id`` counts as 0. All else stays as it is, spaces, line breaks and null texts included. Adds ``n_words`` and ``n_removed``, in place of columns
    of these names. Rows with equal ``doc_id`` and text are copies of each other,
    but have no order: with ``keep_first`` they keep the same words.
    """
    documents = documents.drop("n_words", "n_removed")
    place = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, spans in zip(batch.column(place), span_arrays(batch.column(batch.num_columns - 1))):
                whole = (text.as_py() or "").encode()
                kept, removed = _cut(whole, spans)
                texts.append(text.as_py() if spans is None else kept.decode())
                counts.append((len(whole.split()), removed))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1))], [*batch.schema.names[:-1], "n_words", "n_removed"])

    out = documents.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return with_spans(documents, repeated_words(documents, width, keep_first)).mapInArrow(clean, out)


def kept_digest(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``kept_sha256``, of its words joined by single spaces."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], [*batch.schema.names[:-1], "kept_sha256"])

    others = [c for c in texts.columns if c != "text"]
    ordered = texts.select(*others, "text")
    return ordered.mapInArrow(digest, ordered.withColumnRenamed("text", "kept_sha256").schema)
