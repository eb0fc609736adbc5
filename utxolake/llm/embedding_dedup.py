"""Groups vectors that point in nearly the same direction and keeps one of each group.

Spherical k-means, fitted on a bounded sample, cuts the sphere into cells. Each vector is at home in the cell of its
nearest centre and visits every later cell that a vector close to it can be at home in, so no link is missed. How many
these are depends on the vectors: few where they lie in tight groups, up to all where they point everywhere, and then
the work grows with the square of their number. Cells are compared as products of blocks of bounded size; a block pair returns a row for each vector: how many vectors it is close to, and one link to its local
group. Equal vectors are one row with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.operators.graph import components
from utxolake.sources.staging import stage


#: Vectors without an id take numbers from here on while they are grouped.
_UNNAMED = 1 << 62


class Cells(NamedTuple):
    """``fitted`` vectors at most set the centres, one for ``rows`` vectors up to ``most``.

    ``block`` is the number of vectors on either side of a product.
    """

    fitted: int = 20_000
    rows: int = 8000
    most: int = 4096
    block: int = 8000


def centres(sample: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: unit vectors that are the directions of the sums of their nearest samples."""
    found = sample[np.linspace(0, len(sample) - 1, number).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ found.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.where(length > 0, length, 1), found)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit rows in double precision; all lists are of one length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells_to_meet(vectors: np.ndarray, found: np.ndarray, threshold: float) -> list[list[int]]:
    """Each vector's home, the cell of its nearest centre, and then the later cells in which a partner can be at home.

    Let x have its home at centre h and a partner y at c. Then y(h - c) <= 0, so x(h - c) <= (x - y)(h - c), which is at most
    |x - y| |h - c|, and |x - y| is at most the root of 2 - 2 ``threshold``.
    """
    close = vectors @ found.T
    home = close.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * found[home] @ found.T, 0))
    slack = 1e-6  # for rounding
    visited = close.max(axis=1, keepdims=True) - close <= np.sqrt(max(2 - 2 * threshold, 0)) * apart + slack
    visited &= np.arange(len(found)) > home[:, None]
    return [[h, *np.flatnonzero(v).tolist()] for h, v in zip(home.tolist(), visited)]


def _in_cells(distinct: DataFrame, cells: Cells, threshold: float) -> DataFrame:
    """Adds ``cells``: the home first. Vectors of another length than most have one cell for their length."""
    lengths = distinct.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length, rows = lengths[0] if lengths else (1, 0)
    sample = distinct.where(F.size("vector") == length).orderBy("key1", "key2").limit(cells.fitted).select("vector").toArrow()
    number = min(-(-rows // cells.rows), cells.most, len(sample))
    found = centres(_matrix(sample.column(0).combine_chunks()), number) if number else np.zeros((0, length))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            sizes = np.diff(vectors.offsets.to_numpy())
            out = [[-int(n)] for n in sizes]
            usual = np.flatnonzero(sizes == length)
            for part in np.array_split(usual, len(usual) // 1000 + 1):
                if len(part):
                    for k, own in zip(part.tolist(), _cells_to_meet(_matrix(vectors.take(pa.array(part))), found, threshold)):
                        out[k] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return distinct.mapInArrow(near, distinct.withColumn("cells", F.array(F.lit(0))).schema)


def _local_groups(near: np.ndarray, same: bool) -> np.ndarray:
    """Numbers the groups that the links of ``near`` hold together, over its rows and then, unless ``same``, its columns; -1: no link."""
    rows, columns = near.shape
    group = np.full(rows if same else rows + columns, -1)
    for start in np.flatnonzero(near.any(axis=1)):
        front = np.array([start]) if group[start] < 0 else []
        while len(front):
            group[front] = start
            ahead = np.flatnonzero(near[front].any(axis=0))
            if not same:
                ahead = ahead[group[rows + ahead] < 0]
                group[rows + ahead] = start
                ahead = np.flatnonzero(near[:, ahead].any(axis=1))
            front = ahead[group[ahead] < 0]
    return group


def _summed(near: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """``near @ copies``, some rows at a time, as numbers take more room than flags."""
    return np.concatenate([near[at : at + 500] @ copies for at in range(0, max(len(near), 1), 500)])


def _block_product(threshold: float):
    schema = ["key1", "key2", "node", "links", "root"]

    def product(key: tuple, table: pa.Table) -> pa.Table:
        _, first, second = (k.as_py() for k in key)
        table = table.combine_chunks()
        column = lambda name: table.column(name).chunk(0) if table.num_rows else table.column(name)
        block = column("block").to_numpy()
        vectors, copies = _matrix(column("vector")), column("copies").to_numpy()
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        near = np.zeros((len(left), len(right)), bool)
        for at in range(0, len(left), 500):
            part = left[at : at + 500]
            near[at : at + 500] = vectors[part] @ vectors[right].T >= threshold
        same = first == second
        if same:
            np.fill_diagonal(near, False)
            near |= near.T
        rows = left if same else np.concatenate([left, right])
        links = _summed(near, copies[right])
        if not same:
            links = np.concatenate([links, _summed(near.T, copies[left])])
        group = _local_groups(near, same)
        rows, links, group = rows[group >= 0], links[group >= 0], group[group >= 0]
        node = column("node").to_numpy()[rows]
        root = np.full(len(left) + 1, np.iinfo(np.int64).max)
        np.minimum.at(root, group, node)
        keys = (column(k).to_numpy()[rows] for k in ("key1", "key2"))
        return pa.table([*keys, node, links.astype(np.int64), root[group]], schema)

    return product


def near_vectors(vectors: DataFrame, threshold: float = 0.9, cells: Cells = Cells()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Two vectors link when their cosine is ``threshold`` or more; ``n_links`` counts other rows linked directly.
    ``component_id`` is the smallest ``vec_id`` reachable by links, and its row is ``kept``. Vectors that are null or zero or hold null
    or non-finite components link with nothing, and neither do vectors of different lengths. Rows with one ``vec_id``
    are in one group. A row without ``vec_id`` links as others do, but gives no group its name.
    """
    keys = {"key1": F.xxhash64("embedding"), "key2": F.xxhash64(F.lit(7), "embedding")}
    rows = vectors.select("vec_id", "embedding", usable("embedding").alias("usable"))
    distinct = rows.where("usable").withColumns(keys).groupBy("key1", "key2").agg(
        F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", F.col("embedding").alias("vector"))).alias("first"), F.count("*").alias("copies"))
    distinct = stage(distinct.select("key1", "key2", "copies", F.col("first.vec_id").cast("long").alias("id"), "first.vector"), "vectors")
    placed = stage(_in_cells(distinct, cells, threshold).withColumn("node", F.coalesce("id", F.col("key1").bitwiseAND(F.lit(_UNNAMED - 1)) + _UNNAMED)).drop("id"), "placed_vectors")

    # The blocks of those at home come first. Each of them meets all blocks of its cell; two visitors meet elsewhere.
    in_cell = placed.select("*", F.posexplode("cells").alias("visit", "cell")).withColumn("visit", F.col("visit") > 0).drop("cells")
    number = lambda visit: F.ceil(F.count_if(F.col("visit") == visit) / cells.block).cast("int")
    blocks = stage(in_cell.groupBy("cell").agg(number(False).alias("homes"), number(True).alias("visits")), "blocks")
    dealt = in_cell.join(F.broadcast(blocks.where("homes > 0")), "cell").withColumn(
        "block", F.expr("cast(if(visit, homes + pmod(key2, visits), pmod(key2, homes)) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, if(visit, homes, homes + visits) - 1)"))).withColumns(
        {"first_block": F.least("block", "other"), "second_block": F.greatest("block", "other")}).drop("other", "homes", "visits", "visit")
    found = dealt.groupBy("cell", "first_block", "second_block").applyInArrow(
        _block_product(threshold), "key1 long, key2 long, node long, links long, root long")
    found = stage(found, "vector_links")

    groups = components(found.select(F.col("node").alias("high"), F.col("root").alias("low")))
    links = found.groupBy("key1", "key2").agg(F.sum("links").alias("links"))
    summary = placed.select("key1", "key2", "copies", "node").join(links, ["key1", "key2"], "left").join(groups, "node", "left").select(
        "key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    summary = summary.withColumn("component", F.when(F.col("component") < _UNNAMED, F.col("component")))
    own = rows.withColumns({k: F.when(F.col("usable"), v) for k, v in keys.items()}).drop("embedding")
    component = F.coalesce("component", "vec_id")
    return own.join(summary, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
