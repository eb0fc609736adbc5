"""Links documents whose sets of word n-grams have a given Jaccard similarity or more, without missing a pair.

The overlap of all documents is the product of the document-by-n-gram matrix with its transpose. Sizes bound what
has to be multiplied: with its n-grams in one global order, rare ones first, a document of n n-grams can only reach
a partner through its first n - ceil(t n) + 1 columns (its *head*). The product is taken in blocks:

1. Documents with equal sets are one row.
2. Within a column of the heads, every row is paired with the column's leader, the row that has it earliest.
   Sizes and positions rule out nearly all pairs that do not link; the others are multiplied out in full.
3. Rows of one column that are still in different components are paired with each other, in the same way. What
   all near copies of a text share comes late in their order. Those that differ too much from the text for a link
   have heads of their own changes, so they only meet where they share some of these.

So a large group of near copies costs a pair for each member and not for each two of them. Rows are multiplied out
cluster by cluster, so that a row travels once for its cluster and not once for each of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from utxolake.llm.passages import common_grams, first_bits, keyed
from utxolake.llm.text import Piece, Sums, mixed, pieces, signed, words
from utxolake.operators.graph import components
from utxolake.sources.staging import frees_tables, stage


#: Documents whose full rows are needed are marked in a table of this many bits, by hash, so that texts need no
#: shuffle. Rows marked by mistake find no pair.
_SLOTS = 1 << 23
#: Classes of grams, by hash, whose counts bound an overlap; long documents have more, so that a class holds few grams.
_CLASSES, _IN_CLASS = 256, 4
#: Grams that are multiplied out together; larger clusters are cut into parts of this size, and two parts meet at a time.
_BLOCK = 1 << 19


def gram_sets(piece: Piece, n: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row, row by row and ascending, and how many stand before each row.

    A-Z count as a-z. Fewer than n words are one gram. ``common`` marks grams that come last.
    """
    found = words(piece, lower=True)
    sums, first, end = Sums(found.code), found.offsets[:-1], found.offsets[1:]
    size = np.where(end > first, np.maximum(end - first - n + 1, 1), 0)
    row = np.repeat(np.arange(len(size)), size)
    start = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[row]
    gram = sums.of(start, np.minimum(start + n, end[row]))
    if common is not None:
        gram = gram >> np.uint64(1) | common[first_bits(gram)].astype(np.uint64) << np.uint64(63)
    order = np.argsort(gram)
    order = order[np.argsort(row[order].astype(np.uint16 if len(size) < 1 << 16 else np.int64), kind="stable")]
    gram, row = gram[order], row[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    return gram[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def _class_counts(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Each row's number of grams in every class, a byte for each; nothing where a number is too large for that."""
    size = np.diff(offsets)
    classes = np.int64(_CLASSES) << np.ceil(np.log2(np.maximum(size / (_CLASSES * _IN_CLASS), 1))).astype(np.int64)
    ends = np.cumsum(classes)
    keys = np.repeat(ends - classes, size) + (grams & np.repeat(classes - 1, size).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(keys, minlength=ends[-1])
    rows = np.split(np.minimum(counts, 255).astype(np.uint8), ends[:-1])
    return [row.tobytes() if row.max() < 255 else b"" for row in rows]


def _sets(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, mark, size, set1, set2, head, counts`` of each document with words; ``set1`` and ``set2`` name equal sets."""
    common = common_grams(texts, lambda piece: gram_sets(piece, n)[0])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(common).astype(bool)
        for batch in batches:
            for piece in pieces(batch.column(2)):
                grams, offsets = gram_sets(piece, n, table)
                size = np.diff(offsets)
                rows = np.flatnonzero(size)
                if not len(rows):
                    continue
                names = [np.add.reduceat(mixed(grams * np.uint64(k)), offsets[rows]) for k in (1, 0x9E3779B97F4A7C15)]
                size, counts = size[rows], _class_counts(grams, np.append(offsets[rows], len(grams)))
                head = size - -(-percent * size // 100) + 1
                ends = np.cumsum(head)
                at = np.arange(ends[-1]) + np.repeat(offsets[rows] - ends + head, head)
                heads = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(signed(grams[at])))
                of = pa.array(rows + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of), pa.array(size.astype(np.int32)), *(pa.array(signed(x)) for x in names), heads, pa.array(counts, pa.binary())],
                    ["id", "mark", "size", "set1", "set2", "head", "counts"])

    return texts.mapInArrow(found, "id long, mark int, size int, set1 long, set2 long, head array<long>, counts binary")


def _may_link(percent: int) -> Column:
    """Whether the sizes, and the places ``at`` of the first common gram, leave room for enough overlap."""
    room = F.least(F.col("size") - F.col("at"), F.col("other.size") - F.col("other.at"))
    return (100 + percent) * room >= percent * (F.col("size") + F.col("other.size"))


@F.pandas_udf(LongType())
def _most_overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """No two sets share more grams than this, given how many each has in every class."""
    most = np.full(len(a), np.iinfo(np.int32).max, np.int64)
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)], np.int64).reshape(-1, 2)
    for both in np.unique(sizes, axis=0):
        if both.all():
            rows, classes = np.flatnonzero((sizes == both).all(axis=1)), both.min()
            x, y = (np.frombuffer(b"".join(c.iloc[rows]), np.uint8).reshape(len(rows), -1, classes).sum(axis=1, dtype=np.uint32) for c in (a, b))
            most[rows] = np.minimum(x, y).sum(axis=1, dtype=np.int64)
    return pd.Series(most)


def _overlaps(pairs: pa.Table, rows: pa.Table) -> pa.Table:
    """Adds to each pair how many grams its two rows share."""
    lists = pa.concat_arrays(rows["grams"].chunks)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    grams = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    ids = np.unique(rows["id"].to_numpy())
    ends = [pairs[c].combine_chunks() for c in ("a", "b")]

    def key(of: pa.Table | pa.StructArray) -> np.ndarray:
        id_, mark = (of[c] if isinstance(of, pa.Table) else of.field(c) for c in ("id", "mark"))
        return np.searchsorted(ids, id_.to_numpy()) << 32 | mark.to_numpy().astype(np.int64) & 0xFFFFFFFF

    own = key(rows)
    order = np.argsort(own)
    a, b = (order[np.searchsorted(own, key(end), sorter=order)] for end in ends)
    overlap, marked, last = np.zeros(len(a), np.int64), np.zeros(len(grams), bool), None
    for k in np.argsort(b, kind="stable"):
        if b[k] != last:
            marked[:] = False
            last = b[k]
            marked[grams[offsets[last] : offsets[last + 1]]] = True
        overlap[k] = np.count_nonzero(marked[grams[offsets[a[k]] : offsets[a[k] + 1]]])
    sizes = sum(end.field("size").to_numpy().astype(np.int64) for end in ends)
    return pa.table({"high": ends[0].field("id"), "low": ends[1].field("id"), "sizes": sizes, "overlap": overlap})


def _in_blocks(pairs: DataFrame) -> DataFrame:
    """Adds ``block`` to each pair: the same for the pairs of a cluster, or of two parts of a large one.

    Small clusters share blocks. Two parts of a large one have a block of their own, so no block grows with a cluster.
    """
    clusters = components(pairs.select(F.col("a.id").alias("high"), F.col("b.id").alias("low")))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end")).distinct()
    known = ends.join(clusters, F.col("end.id") == F.col("node"), "left").select("end", F.coalesce("component", "end.id").alias("cluster"))
    sizes = stage(known.groupBy("cluster").agg(F.sum("end.size").alias("grams")), "clusters")
    blocks = -(-(sizes.agg(F.sum("grams")).first()[0] or 1) // _BLOCK)
    placed = pairs.join(clusters, F.col("a.id") == F.col("node"), "left").withColumn("cluster", F.coalesce("component", "a.id")).join(sizes, "cluster")
    part = [F.pmod(F.xxhash64(f"{c}.id", f"{c}.mark"), F.ceil(F.col("grams") / _BLOCK)) for c in ("a", "b")]
    block = F.xxhash64("cluster", F.least(*part), F.greatest(*part))
    return placed.select("a", "b", F.when(F.col("grams") > _BLOCK, block).otherwise(F.pmod(block, F.lit(blocks))).alias("block"))


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: id, mark, size) that overlap enough, as edges ``high, low``.

    Full rows of the matrix are only made and multiplied out where the numbers of grams in each class leave room
    for a link.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(chosen).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(table[batch.column(3).to_numpy()]))
            for piece in pieces(batch.column(2)):
                grams, offsets = gram_sets(piece, n)
                of = pa.array(np.arange(piece.first, piece.end))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed(grams)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), lists], ["id", "mark", "grams"])

    def enough(overlap: Column, sizes: Column) -> Column:
        return 100 * overlap >= percent * (sizes - overlap)

    near = pairs
    for c in ("a", "b"):
        own = sets.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), F.col("counts").alias(f"{c}_counts"))
        near = near.join(own, (F.col(f"{c}.id") == F.col("_id")) & (F.col(f"{c}.mark") == F.col("_mark"))).drop("_id", "_mark")
    near = stage(near.where(enough(_most_overlap("a_counts", "b_counts"), F.col("a.size") + F.col("b.size"))).select("a", "b"), "open_pairs")
    near = stage(_in_blocks(near), "blocks")
    ends = near.select("block", F.explode(F.array("a", "b")).alias("end")).select(F.col("block").alias("within"), "end.id", "end.mark").distinct()
    slot = F.pmod(F.hash("id", "mark"), F.lit(_SLOTS)).alias("slot")
    slots = ends.select(slot).distinct().toArrow().column("slot").to_numpy()
    chosen = np.zeros(_SLOTS, bool)
    chosen[slots] = True
    chosen = np.packbits(chosen)
    rows = texts.select("id", "mark", "text", slot).mapInArrow(found, "id long, mark int, grams array<long>").join(ends, ["id", "mark"])
    overlaps = near.groupBy("block").cogroup(rows.groupBy("within")).applyInArrow(_overlaps, "high long, low long, sizes long, overlap long")
    return overlaps.where(enough(F.col("overlap"), F.col("sizes"))).select("high", "low")


def _unsettled(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of rows of one column that may link and are in different components, once for each such column.

    ``inside`` marks rows in the component of the column's leader.
    """
    outside = placed.where("not inside").select("gram", "at", "size", "id", "mark", "component")
    rest = placed.select("gram", F.struct("at", "size", "id", "mark").alias("other"), F.col("component").alias("their"), "inside")
    once = F.col("inside") | (F.struct("id", "mark") > F.struct("other.id", "other.mark"))
    pairs = outside.join(rest, "gram").where((F.col("component") != F.col("their")) & once & _may_link(percent))
    return pairs.select(F.struct("id", "mark", "size").alias("a"), F.struct("other.id", "other.mark", "other.size").alias("b"))


@frees_tables
def link_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``id, mark, size, component`` of each document with words, as ``keyed`` names documents.

    Two documents link when the overlap of their sets of n-grams is ``percent`` per cent of the union or more.
    ``component`` is the smallest ``doc_id`` reachable by links. Rows with one ``doc_id`` count as one document, and
    those without are left out.
    """
    texts = keyed(documents.where("doc_id is not null").select("doc_id", "text")).select("id", "mark", "text")
    sets = stage(_sets(texts, n, percent), "gram_sets")
    alike = stage(sets.groupBy("set1", "set2").agg(F.min(F.struct("id", "mark", "size", "head")).alias("first")), "distinct_sets")
    heads = alike.select("first.id", "first.mark", "first.size", F.posexplode("first.head").alias("at", "gram")).repartition("gram")  # shuffled once for both uses
    leaders = heads.groupBy("gram").agg(F.count("*").alias("rows"), F.min(F.struct("at", "size", "id", "mark")).alias("other"))
    columns = stage(heads.join(leaders.where("rows > 1"), "gram"), "columns")
    a, b = F.struct("id", "mark", "size").alias("a"), F.struct("other.id", "other.mark", "other.size").alias("b")
    apart = F.expr("id != other.id or mark != other.mark")
    led = stage(columns.where(apart & _may_link(percent)).select(a, b).distinct(), "pairs")
    edges = stage(_linked(led, sets, texts, n, percent), "links")

    known = components(edges)
    open_columns = columns.where("rows > 2").drop("rows")  # of two rows one leads, and that pair is known
    placed = open_columns.join(known, open_columns["id"] == known["node"], "left").withColumn("component", F.coalesce("component", "id")).drop("node")
    of_leader = known.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    placed = placed.join(of_leader, placed["other.id"] == of_leader["leader"], "left").withColumn("inside", F.col("component") == F.coalesce("main", "other.id"))
    left = _unsettled(stage(placed.where(apart), "placed"), percent).distinct()
    more = _linked(stage(left, "pairs"), sets, texts, n, percent)

    groups = components(edges.union(more))
    names = alike.select("set1", "set2", F.col("first.id").alias("node"))
    same = sets.select("id", "mark", "size", "set1", "set2").join(names, ["set1", "set2"])
    return same.join(groups, "node", "left").select("id", "mark", "size", F.coalesce("component", "node").alias("component"))


def with_components(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Adds ``n_shingles``, the number of distinct n-grams, and ``component_id``, the smallest linked ``doc_id``, to each row.

    A text without words has none and is alone. Columns of these names are replaced.
    """
    documents = documents.drop("n_shingles", "component_id")
    links = link_documents(documents, n, percent).dropDuplicates(["id", "mark"]).select(
        F.col("id").alias("_id"), F.col("mark").alias("_mark"), "size", "component")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.hash("text", F.isnull("doc_id")).alias("_m"))
    joined = rows.join(links, (F.col("row.doc_id") == F.col("_id")) & (F.col("_m") == F.col("_mark")), "left")
    return joined.select("row.*", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "row.doc_id").alias("component_id"))
