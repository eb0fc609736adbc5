"""Mines hard negatives for contrastive training with the threshold algorithm.

A hard negative is a row of another label that scores nearly as high with an anchor as one of the anchor's positives does. Candidates
are dealt into blocks of bounded size, and each block keeps one sorted list for each dimension. An anchor reads all lists
at once, from the large end where its own component is positive and from the small end where it is negative, and
scores each row it comes across in full. What it has not met by then cannot score more than the rows it stands at add up to; once
that threshold is below the last score still wanted in every window, the block is done. Blocks return a few rows for
each anchor, which are then ranked together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxolake.sources.staging import stage

#: Candidates that share sorted lists, and anchors that read them in one task.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 4096
#: Rows read of each list before the threshold is first looked at; from then on four times as many each time.
FIRST_DEPTH = 16
#: Components are compared in steps of 1/256 and count as this many steps at most.
STEPS, MOST_STEPS = 256, 1 << 22

_FOUND = "anchor_id long, window int, found_id long, score long"


def _scaled(vector: str) -> Column:
    """Components as whole numbers of steps, rounded down; null if one is missing or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    steps = F.transform(vector, lambda x: F.greatest(F.lit(-MOST_STEPS), F.least(F.lit(MOST_STEPS), F.floor(x.cast("double") * STEPS))).cast("int"))
    return F.when(finite, steps)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list, cut or filled up with zeros to ``width``."""
    lists = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width).astype(np.float64)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = place < width
    out[row[kept], place[kept]] = values[kept]
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max((int(np.diff(c.offsets.to_numpy()).max(initial=0)) for c in column.chunks), default=0)


class SortedLists:
    """The rows of a block in the order of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        exact = vectors.size == 0 or np.abs(vectors).max() ** 2 * vectors.shape[1] < 2**52
        self.vectors = vectors if exact else vectors.astype(np.int64)  # sums that doubles hold exactly are much faster
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window of scores (low, high): its first ``k`` eligible rows by score, then id, with their scores."""
        anchor = anchor.astype(self.vectors.dtype)
        used = np.flatnonzero(anchor)
        down = anchor[used] > 0
        count = len(self.ids)
        seen = np.zeros(count, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        start, depth = 0, FIRST_DEPTH if len(used) else count
        while True:
            depth = min(depth, count)
            fresh = np.zeros(count, bool)
            if len(used):
                fresh[self.order[start:depth, used[~down]]] = True
                fresh[self.order[count - depth : count - start, used[down]]] = True
            else:
                fresh[:] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh & eligible)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, (self.vectors[new] @ anchor).astype(np.int64)])
            if depth == count or seen.all():
                break
            at = np.where(down, self.order[count - depth, used], self.order[depth - 1, used])
            threshold = int((self.vectors[at, used] * anchor[used]).sum())
            ranked = np.sort(scores)
            last = np.searchsorted(ranked, [high for _, high in windows], "right") - k
            if all(threshold < low or (i >= 0 and threshold < ranked[i]) for i, (low, _) in zip(last, windows)):
                break
            start, depth = depth, depth * 4
        order = np.lexsort((self.ids[rows], -scores))
        falling = -scores[order]
        found = []
        for low, high in windows:
            first = np.searchsorted(falling, -high)
            chosen = order[first : max(first, min(first + k, int(np.searchsorted(falling, -low, "right"))))]
            found.append(np.stack([self.ids[rows[chosen]], scores[chosen]]))
        return found


def _read_lists(k: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def task(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and anchors.num_rows:
            width = min(_width(candidates["vector"]), _width(anchors["anchor_vector"]))
            lists = SortedLists(candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["vector"], width))
            ids, labels, vectors = anchors["anchor_vec_id"].to_numpy(), anchors["anchor_label"].to_numpy(), _matrix(anchors["anchor_vector"], width)
            for anchor, label, vector, windows in zip(ids, labels, vectors, anchors["windows"].to_pylist()):
                eligible = (lists.labels == label) & (lists.ids != anchor) if same else lists.labels != label
                bounds = [(w["low"], w["high"]) for w in windows]
                for window, (found, scores) in zip(windows, lists.best(vector, eligible, bounds, k)):
                    out.append((np.full(len(found), anchor), np.full(len(found), window["window"], np.int32), found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.int64)]
        return pa.table(columns, ["anchor_id", "window", "found_id", "score"])

    return task


def _first(rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, k: int, same: bool) -> DataFrame:
    """``anchor_id, window, found_id, score, rank``: the first ``k`` rows in each window of each anchor.

    Every block of candidates meets every chunk of anchors in a task of its own.
    """
    spread = lambda column, n, salt: F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "label", "vector", spread("vec_id", blocks, 0).alias("block"), every(chunks).alias("chunk"))
    own = [F.col(c).alias(f"anchor_{c}") for c in ("vec_id", "label", "vector")]
    readers = anchors.select(*own, "windows", spread("vec_id", chunks, 1).alias("anchor_chunk"), every(blocks).alias("anchor_block"))
    tasks = lambda df, *key: df.repartition(blocks * chunks, *key).groupBy(*key)
    found = tasks(candidates, "block", "chunk").cogroup(tasks(readers, "anchor_block", "anchor_chunk")).applyInArrow(_read_lists(k, same), _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from rows of ``vec_id, label, embedding``.

    The score of two rows is the inner product of their components in whole steps of 1/256, rounded down. Higher
    scores come first, then smaller ``vec_id``. ``anchors`` tells, from ``vec_id`` and ``label``, which rows are anchors. The positives of an anchor
    are its first other rows of the same label. For each of them, the first rows of other labels that score at least
    ``percent`` of the positive's score, and no more than it, are its negatives; ``rank`` counts them from 1. A positive
    without negatives gives no row.

    Rows without ``vec_id``, label or vector, or with a null or non-finite component, take no part. Rows with one ``vec_id``
    count once, with the smallest label and then the smallest vector. Vectors of different lengths are compared over the length of the
    shorter one. Components beyond 16384 in size count as that. Other columns are not read.
    """
    rows = vectors.select("vec_id", "label", _scaled("embedding").alias("vector")).where("vec_id is not null and label is not null and vector is not null")
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = stage(rows.withColumn("anchor", F.coalesce(anchors, F.lit(False))), "vectors")
    number, readers = rows.agg(F.count("*"), F.count_if("anchor")).first()
    sizes = number // BLOCK_ROWS + 1, readers // BLOCK_ANCHORS + 1
    reading = rows.where("anchor").drop("anchor")

    window = lambda number, low, high: F.struct(number.cast("int").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = F.array(window(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62)))
    near = stage(_first(rows, reading.withColumn("windows", anywhere), *sizes, positives, True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("window")), "positives")

    lowest = F.expr(f"({percent} * positive_score + 99) div 100")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(F.col("window"), lowest, F.col("positive_score"))).alias("windows"))
    found = _first(rows, reading.join(windows, "vec_id"), *sizes, negatives, False)
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
