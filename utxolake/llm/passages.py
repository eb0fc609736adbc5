"""Finds text that stands in more than one place of a corpus, without comparing documents with each other.

Let a window be ``width`` tokens (words or bytes) in a row. Each window has an anchor: the one of its short
grams with the lowest hash. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a
document is a chain of *runs* of windows with one anchor each, a few for every hundred tokens. Then:

1. Runs are counted by anchor and content. A content that occurs twice is repeated as a whole.
2. A run that stands alone, but whose anchor also occurs elsewhere, may share some of its windows. Only the
   text of such runs is fetched, once for each content, and compared exactly within its anchor.

Grams that are common in the corpus are the last choice for an anchor. A line that very many documents
share is therefore told apart by what surrounds it and does not gather them all under one anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxolake.llm.text import Piece, Sums, byte_codes, pieces, signed, words
from utxolake.sources.staging import stage

#: Common grams are remembered by their first bits; false hits only change which anchor is chosen.
COMMON_BITS, COMMON_GRAMS, COMMON_FROM = 22, 40_000, 200

#: From an anchor's passages, each with its number of copies, to the repeated byte ranges of each passage.
Compare = Callable[[list[list[bytes]]], list[list[list[tuple[int, int]]]]]


class Windows(NamedTuple):
    """``width`` words or bytes in a row; anchors are grams of ``gram`` of them, one in ``sampled`` if possible."""

    width: int
    gram: int
    of_words: bool
    sampled: int = 1


def lowest_in_window(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _tokens(piece: Piece, of_words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code, first byte and end of each token, and the number of tokens before each row."""
    if of_words:
        found = words(piece)
        return found.code, found.start, found.end, found.offsets
    at = np.arange(len(piece.data) + 1)
    return byte_codes(piece.data), at[:-1], at[1:], piece.offsets


def runs(piece: Piece, windows: Windows, common: np.ndarray) -> list[np.ndarray]:
    """Row, anchor, content, first byte within the row and number of bytes of each run of windows."""
    codes, start, end, offsets = _tokens(piece, windows.of_words)
    if len(codes) < windows.width:
        return [np.zeros(0, np.int64)] * 5
    sums = Sums(codes)
    grams = sums.grams(windows.gram)
    bits = np.uint64(len(grams).bit_length())
    order = (grams >> np.uint64(2)) >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    order |= common[first_bits(grams)].astype(np.uint64) << np.uint64(63)
    if windows.sampled > 1:
        order |= (grams % np.uint64(windows.sampled) != 0).astype(np.uint64) << np.uint64(62)
    lowest = lowest_in_window(order, windows.width - windows.gram + 1)
    inside = np.flatnonzero(np.arange(len(lowest)) + windows.width <= np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)])
    if not len(inside):
        return [np.zeros(0, np.int64)] * 5
    lowest = lowest[inside]
    new = np.concatenate([[True], lowest[1:] != lowest[:-1]])
    first, last = inside[new], inside[np.concatenate([new[1:], [True]])]
    anchor = (lowest[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(offsets, first, "right") - 1
    content = sums.of(first, last + windows.width) + (anchor - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [row, signed(grams[anchor]), signed(content), start[first] - piece.offsets[row], end[last + windows.width - 1] - start[first]]


def common_grams(texts: DataFrame, grams_of: Callable[[Piece], np.ndarray]) -> np.ndarray:
    """A packed table by the first bits of a gram's hash: whether it is among the most common of the corpus.

    Grams are counted where they occur three times or more in a few megabytes of text, which those in very many
    documents do. The number of them that comes to the driver is bounded.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                gram, count = np.unique(grams_of(piece), return_counts=True)
                often = count > 2
                yield pa.RecordBatch.from_arrays([pa.array(signed(gram[often])), pa.array(count[often])], ["gram", "n"])

    totals = texts.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = totals.where(F.col("n") >= COMMON_FROM).orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).collect()
    common = np.zeros(1 << COMMON_BITS, bool)
    common[first_bits(np.array([r["gram"] for r in top], np.int64).view(np.uint64))] = True
    return np.packbits(common)


def first_bits(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COMMON_BITS)).astype(np.int64)


def _all_runs(texts: DataFrame, windows: Windows) -> DataFrame:
    def grams_of(piece: Piece) -> np.ndarray:
        grams = Sums(_tokens(piece, windows.of_words)[0]).grams(windows.gram)
        return grams[grams % np.uint64(windows.sampled) == 0]

    common = common_grams(texts, grams_of)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(common).astype(bool)
        for batch in batches:
            ids, marks = batch.column(0), batch.column(1)
            for piece in pieces(batch.column(2)):
                row, *rest = runs(piece, windows, table)
                rows = pa.array(row + piece.first)
                yield pa.RecordBatch.from_arrays([ids.take(rows), marks.take(rows), *map(pa.array, rest)], ["id", "mark", "anchor", "content", "start", "size"])

    return texts.mapInArrow(found, "id long, mark int, anchor long, content long, start long, size long")


def _compared(passages: DataFrame, compare: Compare, keep_first: bool) -> DataFrame:
    """Hands the passages of each anchor to ``compare``, some anchors at a time; with ``keep_first`` in order of their places."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        groups: list[list[tuple]] = []
        for row in rows:
            if not groups or groups[-1][0][0] != row[0]:
                groups.append([])
            groups[-1].append(row)
        spans = compare([[r[5] for r in group] for group in groups])
        out = [(r[1], r[2], r[3] + a, r[3] + b) for group, found in zip(groups, spans) for r, own in zip(group, found) if keep_first or r[4] == 1 for a, b in own]
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["id", "mark", "start", "end"])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > 1 << 19 and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield solve(held)

    order = ["id", "mark", "start"] if keep_first else ["content"]
    return passages.repartition("anchor").sortWithinPartitions("anchor", *order).select(
        "anchor", "id", "mark", "start", "copies", "passage").mapInArrow(solved, "id long, mark int, start long, end long")


def keyed(documents: DataFrame) -> DataFrame:
    """Adds ``id`` and ``mark``, which rows share only if they are equal in ``doc_id`` and text."""
    return documents.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "mark": F.hash("text", F.isnull("doc_id"))})


def repeated_spans(documents: DataFrame, windows: Windows, compare: Compare, keep_first: bool = False) -> DataFrame:
    """``id, mark, spans``: byte ranges, as ``keyed`` names documents, covered by windows that also stand elsewhere.

    Ranges may overlap. Documents without any have no row. With ``keep_first`` only windows count that also stand
    earlier, in a lower ``id`` or before in the same text; ``compare`` then gets passages in this order and has to do the same.
    """
    texts = keyed(documents.select("doc_id", "text")).select("id", "mark", "text")
    found = stage(_all_runs(texts, windows), "runs")
    anchor = Window.partitionBy("anchor")
    place = F.struct("id", "mark", "start")
    totals = [F.count("*").alias("copies"), *([F.min(place).alias("first")] if keep_first else [])]
    contents = found.groupBy("anchor", "content").agg(*totals).select(
        "*", F.count("*").over(anchor).alias("kinds"), F.min("copies").over(anchor).alias("fewest"))
    is_open = F.expr("kinds > 1" if keep_first else "kinds > 1 and fewest = 1").alias("open")
    contents = contents.where("copies > 1 or kinds > 1").select("anchor", "content", "copies", is_open, *(["first"] if keep_first else []))
    shared = stage(found.join(contents, ["anchor", "content"]), "shared_runs")
    one = shared.where("open").groupBy("anchor", "content").agg(F.min(F.struct("id", "mark", "start", "size", "copies")).alias("at")).select("anchor", "content", "at.*")
    bodies = texts.select("id", "mark", F.col("text").cast("binary").alias("body"))
    passages = one.join(bodies, ["id", "mark"]).withColumn("passage", F.expr("substring(body, cast(start + 1 as int), cast(size as int))"))
    again = shared.where(place != F.col("first")) if keep_first else shared.where("copies > 1")
    whole = again.select("id", "mark", "start", (F.col("start") + F.col("size")).alias("end"))
    return whole.union(_compared(passages, compare, keep_first)).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal ranges that the rows (start, end) of ``spans`` cover."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return spans[new, 0], reach[np.concatenate([new[1:], [True]])]


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds the spans to each row as its last column, null where nothing is repeated."""
    name = "spans"
    while name in map(str.lower, documents.columns):
        name = f"_{name}"
    key = keyed(documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text")).select("row", "id", "mark")
    return key.join(spans, ["id", "mark"], "left").select("row.*", F.col("spans").alias(name))


def span_arrays(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each row's spans as an array with a row for each, or None."""
    starts, ends = (column.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    both = np.stack([starts, ends], axis=1).astype(np.int64)
    offsets, known = column.offsets.to_numpy(), column.is_valid().to_numpy(zero_copy_only=False)
    for k, there in enumerate(known):
        yield both[offsets[k] : offsets[k + 1]] if there and offsets[k + 1] > offsets[k] else None
