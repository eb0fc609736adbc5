"""Scores the severity of unfit text with a cumulative-link (proportional odds) model.

Grades are ordered. One weight for each text feature serves all thresholds between grades, so rare
high grades learn from the common ones: P(grade > k) = sigmoid(weights . features - threshold k). The
score is the expected grade. Features are hashed words, word beginnings and runs of
symbols, each counted once for a document. Those that are not clearly tied to the grade are left out, so
that a long document is not judged by the sum of many small errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from utxolake.llm.text import LOWER, SPACE, Sums, byte_codes, pieces, rows_of, word_bounds

#: Hashed features; word beginnings of these many bytes are features too.
FEATURES, BEGINNINGS = 1 << 20, (4, 5, 6)
#: Labelled documents that a model is fitted on, at most, for each grade.
FITTED_ROWS = 3000

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Severity(NamedTuple):
    """A fitted model: a weight for each feature, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k), a column for each k."""
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: their number, and the row and feature of each distinct feature in a row, rows ascending.

    ``wanted`` marks the features to keep.
    """
    for piece in pieces(texts):
        sums = Sums(byte_codes(LOWER[piece.data]))
        found = []
        for between, beginnings in ((~_LETTERS, (None, *BEGINNINGS)), (_LETTERS | SPACE, (None,))):
            start, end = word_bounds(piece.data, piece.offsets, between)
            row = rows_of(np.searchsorted(start, piece.offsets))
            for n in beginnings:
                long = slice(None) if n is None else end - start > n
                feature = (sums.of(start[long], end[long] if n is None else start[long] + n) >> np.uint64(8)).astype(np.int64) % FEATURES
                rows = row[long]
                if wanted is not None:
                    kept = wanted[feature]
                    feature, rows = feature[kept], rows[kept]
                found.append(rows * FEATURES + feature)
        both = np.unique(np.concatenate(found))
        yield piece.end - piece.first, both // FEATURES, both % FEATURES


def chosen_labels(labels: DataFrame, grades: int, rows: int = FITTED_ROWS) -> DataFrame:
    """At most ``rows`` of ``doc_id, grade`` for each grade, by a hash of ``doc_id``: few enough to send to all tasks."""
    known = labels.where("doc_id is not null").select("doc_id", "grade").distinct()
    by_grade = [known.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for grade in range(grades)]
    return reduce(DataFrame.union, by_grade)


def fit(labelled: DataFrame, grades: int, rows: int = FITTED_ROWS, rounds: int = 600) -> Severity:
    """Fits ``text`` to ``grade`` (0 to ``grades`` - 1) on at most ``rows`` documents of each grade, chosen by hash.

    Rows without text or grade are left out. Features in fewer than five of the documents are not used.
    """
    numbers, lists = [], []
    for grade in range(grades):
        chosen = labelled.where((F.col("grade") == grade) & F.col("text").isNotNull()).orderBy(F.xxhash64("text")).limit(rows)

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n, row, feature in features(batch.column(0)):
                    lists = np.split(feature.astype("<i4"), np.searchsorted(row, np.arange(1, n)))
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in lists], pa.binary())], ["features"])

        got = [np.frombuffer(r[0], "<i4") for r in chosen.select("text").mapInArrow(listed, "features binary").collect()]
        lists += got
        numbers += [grade] * len(got)
    grade, lengths = np.array(numbers, np.int64), np.array([len(x) for x in lists], np.int64)
    weights, thresholds = np.zeros(FEATURES, np.float32), np.arange(grades - 1, dtype=float)
    if not lengths.sum():
        return Severity(weights, thresholds + 20)
    row, feature = np.repeat(np.arange(len(lists)), lengths), np.concatenate(lists)
    used = _telling(row, feature, grade)
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    kept = place[feature] >= 0
    w, cuts = _descend(row[kept], place[feature[kept]], grade, len(used), grades, rounds)
    weights[used] = w
    return Severity(weights, cuts)


def _telling(row: np.ndarray, feature: np.ndarray, grade: np.ndarray) -> np.ndarray:
    """Features among whose documents some grade's share is clearly off: by 4 standard errors for a few hundred documents, up to 9 for thousands.

    More documents bring more rare features, and with them more that are off by chance.
    """
    errors = min(9.0, len(grade) ** 0.25)
    seen = np.bincount(feature, minlength=FEATURES)
    tied = np.zeros(FEATURES, bool)
    for own in (grade == g for g in np.unique(grade)):
        off = np.bincount(feature, (own - own.mean())[row], FEATURES) / np.sqrt(np.maximum(seen, 1)) / max(own.std(), 1e-9)
        tied |= np.abs(off) > errors
    return np.flatnonzero(tied & (seen >= errors - 1))


def _descend(row: np.ndarray, column: np.ndarray, grade: np.ndarray, width: int, grades: int, rounds: int):
    """Adam on the mean log-loss of the cumulative links, with a small pull of the weights to 0."""
    w, cuts = np.zeros(width), np.linspace(0, 1, grades - 1) if grades > 2 else np.zeros(1)
    mean, square = np.zeros(width + grades - 1), np.zeros(width + grades - 1)
    over = grade[:, None] > np.arange(grades - 1)
    for k in range(1, rounds + 1):
        x = np.bincount(row, w[column], len(grade))
        slope = (_sigmoid(x[:, None] - cuts) - over) / len(grade)
        step = np.concatenate([np.bincount(column, slope.sum(axis=1)[row], width) + 1e-5 * w, -slope.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * step, 0.99 * square + 0.01 * step**2
        change = 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
        w, cuts = w - change[:width], np.sort(cuts - change[width:])
    return w, cuts


def score(documents: DataFrame, model: Severity, reject: int = 1, certainty: float = 0.5) -> DataFrame:
    """Adds ``severity``, the expected grade, and ``toxic``: whether a grade of ``reject`` or more has a
    probability over ``certainty`` and the text's own features speak for it.

    A null or empty text has no features, so it is not toxic and its severity is that of the thresholds alone. Columns of these names are replaced.
    """
    documents = documents.drop("severity", "toxic")
    wanted = model.weights != 0

    def severity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.bincount(row, model.weights[feature], n) for n, row, feature in features(batch.column("text"), wanted)]
            sums = np.concatenate([*sums, np.zeros(0)])
            above = model.above(sums)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array((above[:, reject - 1] > certainty) & (sums > 0))], [*batch.schema.names, "severity", "toxic"])

    schema = StructType([*documents.schema, StructField("severity", DoubleType()), StructField("toxic", BooleanType())])
    return documents.mapInArrow(severity, schema)
