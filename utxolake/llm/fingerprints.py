"""Document fingerprints by consistent weighted sampling of words.

Each of ``SAMPLES`` draws picks one word of a document together with a level of its weight (its count). Draws depend on
words and not on documents: two documents agree in a draw with the probability of their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones. The share of equal draws estimates it.

For a word of weight w, draw k takes r and c from a gamma distribution of shape 2, b from 0 to 1, all by hash, and with
t = floor(ln w / r + b) ranks it by ln c - r (t - b) - r. The word that ranks lowest is picked, at level t.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxolake.llm.text import Piece, mixed, pieces, rows_of, words

#: Draws of a fingerprint; each is 12 bits of it. The standard error of a likeness is 0.06 at most.
SAMPLES = 64
#: Characters that are fingerprinted together; words they share are drawn once.
_TOGETHER = 1 << 21

_grid = np.linspace(0, 40, 400_001)
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _grid) * np.exp(-_grid), _grid).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_DRAWS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _weighted_words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct word of a row, rows ascending; A-Z count as a-z."""
    found = words(piece, lower=True)
    row = rows_of(found.offsets)
    order = np.argsort(found.code)
    order = order[np.argsort(row[order].astype(np.uint16 if len(piece.offsets) < 1 << 16 else np.int64), kind="stable")]
    code, row = found.code[order], row[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], code[at], np.diff(np.append(at, len(code)))


def _ranked(code: np.ndarray, weight: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each word and draw, its rank in the upper 20 bits and the name of word and level in the lower 12."""
    bits = (code[:, None] * draws).view(np.uint16).reshape(len(code), len(draws), 4)
    r, log_c = _GAMMA[bits[:, :, 3]], _LOG_GAMMA[bits[:, :, 2]]
    b = bits[:, :, 1] * np.float32(2**-16)
    rank, name = log_c + r * (b - np.float32(1)), bits[:, :, 2] ^ bits[:, :, 3]
    more = np.flatnonzero(weight > 1)  # a weight of 1 stays at level 0
    t = np.floor(np.log(weight[more]).astype(np.float32)[:, None] / r[more] + b[more])
    rank[more] -= r[more] * t
    name[more] += (t.astype(np.int64) * 40503).astype(np.uint16)
    return ((np.clip(rank + 100, 0, 127) * np.float32(8192)).astype(np.uint32) << np.uint32(12)) | (name & np.uint16(0xFFF))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of ``SAMPLES`` 12-bit draws for each text; all 0 for one without words."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for piece in pieces(texts, 4 * _TOGETHER):
        row, code, weight = _weighted_words(piece)
        if not len(row):
            continue
        _, once, word = np.unique(code + mixed(weight.astype(np.uint64)), return_index=True, return_inverse=True)
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        for k in range(0, SAMPLES, 16):
            drawn = np.empty((len(once), 16), np.uint32)
            for at in range(0, len(once), 4096):
                some = once[at : at + 4096]
                drawn[at : at + 4096] = _ranked(code[some], weight[some], _DRAWS[k : k + 16])
            out[piece.first + row[first], k : k + 16] = np.minimum.reduceat(drawn[word], first, axis=0) & np.uint32(0xFFF)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of fingerprints, row by row."""
    return (a == b).mean(axis=1)


def with_next(documents: DataFrame) -> DataFrame:
    """Deals ``doc_id, text`` out in ranges of ``doc_id``, each in order and followed by the first row of the next range.

    That extra row is marked ``guest``; the last range is followed by the first row of all.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = documents.select(place.alias("place")).repartitionByRange(parts, "place").groupBy(F.spark_partition_id()).agg(F.min("place")).collect()
    bounds = np.sort(np.array([r[1] for r in starts], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(at: pd.Series) -> pd.Series:
        at = at.to_numpy(np.int64)
        own = np.searchsorted(bounds, at, "right") - 1
        return pd.Series([[k, (k - 1) % len(bounds)] if bounds[k] == x else [k] for k, x in zip(own.tolist(), at.tolist())])

    dealt = documents.select("doc_id", "text", place.alias("place"), F.posexplode(ranges(place)).alias("guest", "part"))
    return dealt.repartition(max(1, len(bounds)), "part").sortWithinPartitions("part", "guest", "place", F.hash("text"), "text")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text, and of an edited one that ends like the next document begins.

    In the edited text the last floor(n / 2) of n characters are replaced by the first as many, or all, of the next document
    by ``doc_id``; the first follows the last. Rows without ``doc_id`` come first, equal ids are ordered by text, null
    texts are empty. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        """Rows of part, guest, id and text; each but the last has its next one behind it."""
        own = [k for k in range(len(rows) - 1) if not rows[k][1]]
        texts = [r[3] for r in rows]
        edited = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in own]
        drawn = fingerprints(pa.array(texts + edited, pa.large_string()))
        plain, changed, following = drawn[own], drawn[len(texts) :], drawn[[k + 1 for k in own]]
        hexes = lambda x: pa.array(["".join(f"{d:03x}" for d in r) for r in x.tolist()], pa.string())
        return pa.RecordBatch.from_arrays([
            pa.array([rows[k][2] for k in own], pa.int64()), pa.array([len(texts[k]) for k in own], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()), hexes(plain), hexes(changed),
            pa.array(likeness(plain, changed), pa.float64()), pa.array(likeness(plain, following), pa.float64())], names)

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for part, guest, doc, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                held.append((part, guest, doc, text.as_py() or ""))
                size += len(held[-1][3])
                if size > _TOGETHER:
                    yield compared(held)
                    held, size = held[-1:], len(held[-1][3]) if len(held[-1][3]) < _TOGETHER else 0
        if held:
            yield compared(held)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(documents).select("part", "guest", F.col("doc_id").cast("long"), "text").mapInArrow(streamed, schema)
