"""Groups words that differ by a single letter, so that rare spellings point to the common one.

Two different words are one edit apart when their common prefix and suffix together reach the length of the longer one less one. One of the two
then covers half of the longer word, so words meet where they share such a half, and nowhere else. There they lie
in padded matrices of code points, and blocks of rows are compared with blocks of columns, one letter position at a
time. Halves that very many words share are cut into blocks that meet pairwise in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.sources.staging import stage

#: Letters of Latin scripts up to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters in a block of words that share a half; a longer word makes a block of its own.
BLOCK_LETTERS = 1 << 18
#: Rows of a matrix that are compared at once.
TILE = 256
#: Words in a task, about; each stands there up to four times.
TASK_WORDS = 1 << 15


def lowered(word: str) -> Column:
    """The column ``word`` with A-Z as a-z; most words have no capitals and stay as they are."""
    return F.when(F.col(word) == F.lower(word), F.col(word)).otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def word_counts(documents: DataFrame, letters: int = 7, times: int = 2) -> DataFrame:
    """``word, n``: how often each word of at least ``letters`` code points stands in the texts, from ``times`` times on.

    Words are the longest runs of ``LETTERS``, with A-Z as a-z; other capitals stay. A null text has none.
    """
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).where(F.length("word") >= letters)
    return found.groupBy(lowered("word").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _halves(words: DataFrame) -> DataFrame:
    """Each word with every half that a word one edit away can share: ``longer`` is the length of the longer of the two."""
    sides = F.explode(F.expr("array(struct(length(word) as longer, true as front), struct(length(word) as longer, false as front), "
                             "struct(length(word) + 1 as longer, true as front), struct(length(word) + 1 as longer, false as front))"))
    half = F.expr("if(front, left(word, longer div 2), right(word, longer div 2))")
    return words.select("word", "n", sides.alias("side")).select("word", "n", "side.*").where("longer > 0").withColumn("half", F.xxhash64("longer", "front", half))


def _block_pairs(entries: DataFrame) -> DataFrame:
    """Adds ``block`` and the pair of blocks that meet, ``first`` and ``second``; nearly all halves have one block."""
    sizes = entries.groupBy("half").agg(F.ceil(F.sum("longer") / BLOCK_LETTERS).cast("int").alias("blocks")).where("blocks > 1")
    dealt = entries.join(sizes, "half", "left").withColumns({"blocks": F.coalesce("blocks", F.lit(1))})
    dealt = dealt.withColumn("block", F.when(F.col("blocks") > 1, F.expr("cast(pmod(xxhash64(word, 1), blocks) as int)")).otherwise(0))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("word", "n", "longer", "front", "half", "block", other).select(
        "word", "n", "longer", "front", "half", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))


def _matrix(words: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of ``longer`` letters or one less: a row for each place, counted from the front and from the back."""
    points = words.astype(f"U{longer}").view(np.uint32).reshape(len(words), longer)
    if points.max() < 256:
        points = points.astype(np.uint8)
    short = points[:, -1] == 0
    back = points.copy()
    back[short, 1:], back[short, 0] = points[short, :-1], 0
    return np.ascontiguousarray(points.T), np.ascontiguousarray(back.T[::-1])


def _common(places: np.ndarray, rows: slice, columns: slice) -> np.ndarray:
    """How many first places are equal, for each pair of a row and a column."""
    same = places[0, rows, None] == places[0, None, columns]
    total = same.astype(np.min_scalar_type(2 * len(places)))
    for at in places[1:]:
        same &= at[rows, None] == at[None, columns]
        if not same.any():
            break
        total += same
    return total


def _near_pairs(words: np.ndarray, longer: int, front: np.ndarray, group: np.ndarray, block: np.ndarray, crossed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of words one edit apart. ``group`` rises; ``crossed`` groups compare only rows of different blocks."""
    head, tail = _matrix(words, longer)
    full = head[-1] != 0
    rows_found, columns_found = [], []
    for at in range(0, len(words), TILE):
        rows = slice(at, min(at + TILE, len(words)))
        columns = slice(np.searchsorted(group, group[at]), np.searchsorted(group, group[rows.stop - 1], "right"))
        prefix = _common(head, rows, columns)
        near = prefix + _common(tail, rows, columns) >= longer - 1
        near &= (prefix >= longer // 2) == front[rows, None]  # a pair that shares both halves counts in front
        near &= full[rows, None] | full[None, columns]
        r, c = np.nonzero(near)
        r, c = r + at, c + columns.start
        real = (r != c) & (group[r] == group[c]) & ~(crossed[r] & (block[r] == block[c]))
        rows_found.append(r[real])
        columns_found.append(c[real])
    return np.concatenate(rows_found), np.concatenate(columns_found)


def _nearest(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For whole groups in order: each word's number of near words in its group, and the most frequent of them."""
    column = lambda name: table.column(name).to_numpy()
    longer, front, half, first, second, block, n = (column(c) for c in ("longer", "front", "half", "first", "second", "block", "n"))
    new = np.zeros(len(half), bool)
    for key in (longer, front, half, first, second):
        new[1:] |= key[1:] != key[:-1]
    group = np.cumsum(new)
    bounds = [*np.flatnonzero(np.diff(longer, prepend=-1)), len(longer)]
    for start, end in zip(bounds, bounds[1:]):
        part = slice(start, end)
        words = table.column("word").slice(start, end - start).to_numpy()
        r, c = _near_pairs(words, int(longer[start]), front[part], group[part], block[part], (first != second)[part])
        if len(r):
            order = np.lexsort((words[c].astype(str), -n[part][c], r))
            rows, begins, counts = np.unique(r[order], return_index=True, return_counts=True)
            best = c[order][begins]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[rows], pa.string()), pa.array(counts), pa.array(n[part][best]), pa.array(words[best], pa.string())], ["word", "near", "form_n", "form"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Holds back the last group of each batch until all of it is there."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = {k: batch.column(k)[len(batch) - 1] for k in ("half", "first", "second")}
        same = pc.and_(pc.and_(*(pc.equal(batch.column(k), last[k]) for k in ("half", "first"))), pc.equal(batch.column("second"), last["second"]))
        begin = pc.index(same, True).as_py()
        if begin or (kept and any(kept[-1].column(k)[0] != v for k, v in last.items())):
            yield from _nearest(pa.Table.from_batches([*kept, batch.slice(0, begin)]))
            kept = []
        kept.append(batch.slice(begin))
    if kept:
        yield from _nearest(pa.Table.from_batches(kept))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root``: where each chain of at most ``steps`` forms ends. Every round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(math.ceil(math.log2(steps))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``word, n``.

    Two words are near when one inserted, deleted or replaced code point turns one into the other; ``n_near`` counts
    them. ``form`` is the near word with the largest ``n`` (the smallest in code-point order among equals) if it is at least ``ratio`` times as
    frequent, else null. ``root`` is the last word on the way from form to form, the word itself if it has none.
    Rows with the same word count as one word with the sum of their ``n``; null words are left out. Other columns
    are not kept.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could point to each other")
    words = stage(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    most, number = words.agg(F.coalesce(F.max("n"), F.lit(1)), F.count("*")).first()
    dealt = _block_pairs(_halves(words))
    dealt = dealt.repartition(number // TASK_WORDS + 1, "half", "first", "second").sortWithinPartitions("longer", "front", "half", "first", "second")
    found = dealt.mapInArrow(_whole_groups, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    near = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr(f"if(-best.less >= {ratio} * n, best, null)").alias("best"))
    near = stage(near.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")), "near_words")
    roots = _roots(near.where("form is not null"), steps=int(math.log(max(most, 1), ratio)) + 1)
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
