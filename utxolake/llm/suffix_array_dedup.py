"""Removes byte strings of a given length that stand more than once in the corpus, with suffix arrays.

The suffixes of an anchor's passages (see ``passages``) are put in order by their first ``width`` bytes, ties by
position. In that order the nearest smaller position of a suffix tells its earlier match, the nearest larger one a later
match; matches of ``width`` bytes are runs of ties, so both are direct neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from utxolake.llm.passages import Windows, merged, repeated_spans, span_arrays, with_spans


def prefix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """The rank of each suffix among all by its first ``width`` bytes, by doubling; equal prefixes have equal ranks.

    Past its end ``data`` goes on with zeros.
    """
    rank, known = data.astype(np.int64) + 1, 1
    while known < width:
        step = min(known, width - known)
        packed = np.zeros(len(rank), np.int64)
        packed[: max(0, len(rank) - step)] = rank[step:]
        packed += rank * (int(rank.max(initial=0)) + 1)
        known += step
        if known >= 8 or known >= width or packed.max(initial=0) >= 1 << 31:
            order = np.argsort(packed)
            ordered = packed[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)])
        else:
            rank = packed
    return rank


def matches(data: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position: whether its ``width`` bytes start earlier, and whether later, in the same group."""
    rank = prefix_ranks(data, width)
    order = np.lexsort((np.arange(len(data)), group, rank))
    same = (rank[order[1:]] == rank[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def shared_bytes(width: int, keep_first: bool = False):
    """Compares the passages of each anchor: ranges covered by ``width`` bytes that start twice or more among them.

    With ``keep_first``, by those that also start earlier.
    """

    def compare(groups: list[list[bytes]]) -> list[list[list[tuple[int, int]]]]:
        sizes = np.array([len(p) for g in groups for p in g])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(p for g in groups for p in g), np.uint8)
        number = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        at = np.arange(len(data))
        passage = np.repeat(np.arange(len(sizes)), sizes)
        whole = at + width <= ends[passage]
        group = np.where(whole, number[passage], -1 - at)  # a start without room for a window matches nothing
        earlier, later = matches(data, group, width)
        hits = np.flatnonzero(earlier if keep_first else earlier | later)
        found: list[list[tuple[int, int]]] = [[] for _ in sizes]
        if len(hits):
            new = np.concatenate([[True], (np.diff(hits) > 1) | (np.diff(passage[hits]) > 0)])
            begins = ends - sizes
            for a, b in zip(hits[new].tolist(), hits[np.concatenate([new[1:], [True]])].tolist()):
                k = passage[a]
                found[k].append((int(a - begins[k]), int(b - begins[k]) + width))
        out, k = [], 0
        for g in groups:
            out.append(found[k : k + len(g)])
            k += len(g)
        return out

    return compare


def remove_repeated_bytes(documents: DataFrame, width: int = 200, keep_first: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` after every byte is removed that is covered by ``width`` bytes that also start elsewhere.

    All copies go, also within one document; overlaps count. With ``keep_first`` the copy with the lowest ``doc_id``, and
    there the first, stays; a missing ``doc_id`` counts as 0. ``kept`` is binary, as a cut may part a character;
    its digest is in lowercase hex. A null text is empty. Rows with equal ``doc_id`` and text are copies of each other,
    but have no order: with ``keep_first`` they keep the same bytes.
    """
    documents = documents.select("doc_id", "text")
    spans = repeated_spans(documents, Windows(width, max(1, width // 5), False, 8 if width >= 100 else 1), shared_bytes(width, keep_first), keep_first)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), span_arrays(batch.column(2))):
                text = (text.as_py() or "").encode()
                first, end = merged(found) if found is not None else (np.zeros(0, int), np.zeros(0, int))
                kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(text)]))
                rows.append((len(text), len(text) - len(kept), len(first), kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return with_spans(documents, spans).mapInArrow(
        clean, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
