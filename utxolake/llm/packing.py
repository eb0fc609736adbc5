"""Packs tokenised documents into training sequences of fixed length with little waste.

Best-fit decreasing runs over the histogram of lengths, not over documents: pieces of one length are
alike, so one step of the plan fills any number of sequences. The plan's size depends on the sequence
length, not on the corpus. Each piece then takes the slot that the plan has for its rank among
the pieces of its length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.sources.staging import stage

#: Pieces of one length that are ranked together; a length with more is ranked in parts.
RANKED_ROWS = 500_000
#: Words whose ids a task remembers.
KNOWN_WORDS = 250_000


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) by word, filled in as words turn up.

    The tokenizer never merges across white space, so the ids of a text are those of its words.
    Words of plain and Latin-1 letters skip the tokenizer's normaliser and splitter, which cost more than the
    merges; ``plain`` says whether the file has the rules that this relies on.
    """

    PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
    PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        sample = "It's naïve, ÉTÉ 42% #<x>_a"
        self.plain = b"".join(map(self._plain, sample.split())) == self._whole(sample)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize("".join(self.letters[b] for b in part.encode()))]
        return np.array(ids, "<u4").tobytes()

    def _plain(self, word: str) -> bytes:
        found = []
        for part in self.PARTS.findall(word.lower()):
            if (ids := self.parts.get(part)) is None:
                if len(self.parts) >= KNOWN_WORDS:
                    self.parts.clear()
                ids = self.parts[part] = self._part(part)
            found.append(ids)
        return b"".join(found)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        quick = self.plain and "<|" not in word and self.PLAIN.fullmatch(word)
        ids = self[word] = self._plain(word) if quick else self._whole(word)
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, re.split("[ \n\t\r]+", unicodedata.normalize("NFC", text))))


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut where longer than ``length``.

    A null or empty text has ``end_id`` alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(tokenizer)
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of.of(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    for column, value in zip(out, (doc, k, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class Slots(NamedTuple):
    """Pieces of ``length`` from rank ``rank`` on lie ``each`` to a sequence, from ``sequence`` and ``offset`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], size: int) -> list[Slots]:
    """Best-fit decreasing for ``counts`` pieces of each length; equally filled sequences are one group."""
    slots, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # first sequence and number of sequences, by free places
    free: list[int] = []  # its keys, ascending

    def put(left: int, sequence: int, number: int) -> None:
        if left and number:
            if left not in room:
                insort(free, left)
            room.setdefault(left, []).append((sequence, number))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            k = bisect_left(free, length)
            if k < len(free):
                left = free[k]
                sequence, number = room[left].pop()
                if not room[left]:
                    del room[left], free[k]
            else:
                left, sequence, number = size, opened, -(-rest // (size // length))
                opened += number
            each = left // length
            full, more = min(number, rest // each), 0
            put(left - each * length, sequence, full)
            if full < number and (more := rest - full * each):
                put(left - more * length, sequence + full, 1)
            put(left, sequence + full + bool(more), number - full - bool(more))
            slots.append(Slots(length, rank, sequence, each, size - left))
            rank += full * each + more
            rest = counts[length] - rank
    return slots


def ranked(pieces: DataFrame, counts: dict[int, int], rows: int = RANKED_ROWS) -> DataFrame:
    """Adds ``rank``, from 0 within each length. Lengths with over ``rows`` pieces are ranked in parts by a hash, and parts follow each other."""
    parts = F.coalesce(F.element_at(F.create_map(*[F.lit(int(x)) for k, n in counts.items() if n > rows for x in (k, -(-n // rows))]), F.col("length")), F.lit(1)) if max(counts.values(), default=0) > rows else F.lit(1)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), parts).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return dealt.withColumn("rank", own).join(sizes, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``; offsets leave no gaps.

    Only the histogram of lengths, at most ``size`` rows, comes to the driver.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = np.array(plan(counts, size), np.int64).reshape(-1, 5)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    firsts = slots[:, 0] << 48 | slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        found = slots[np.searchsorted(firsts, length << 48 | rank, "right") - 1]
        behind = rank - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + behind // found[:, 3], "offset": found[:, 4] + behind % found[:, 3] * length})

    return ranked(pieces, counts).withColumn("slot", slot("length", "rank")).select(
        *pieces.columns, "slot.sequence_id", "slot.offset")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096) -> DataFrame:
    """Where each document's tokens go: one row for each piece, with its place in a sequence of ``size`` tokens."""
    return pack(stage(tokenized_pieces(documents, tokenizer, size), "pieces"), size)
