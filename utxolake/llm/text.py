"""Vectorised words and hashes of Arrow text columns, in pieces of bounded size.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Hashes are
64-bit and the same in every process, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer document makes a piece of its own.
PIECE_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64, 256, np.uint64, endpoint=False)
_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Piece(NamedTuple):
    """Rows ``first`` to ``end`` of a column: their bytes, one after another, and where each begins."""

    first: int
    end: int
    data: np.ndarray
    offsets: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cuts a string or binary column into runs of whole rows of about ``limit`` bytes; null is empty."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), b"" if kind == pa.large_binary() else "")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Piece(first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Sums:
    """Hashes of any stretch of a sequence of 64-bit codes, from running sums."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _power(_BASE_INVERSE, len(self.sums))[start])

    def grams(self, n: int) -> np.ndarray:
        """Of each n codes in a row, by their start."""
        count = max(0, len(self.sums) - n)
        return mixed((self.sums[n:] - self.sums[:count]) * _power(_BASE_INVERSE, count))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


class Words(NamedTuple):
    """Words of a piece: first byte, byte after the last, hash; ``offsets`` counts words before each row."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    offsets: np.ndarray


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and byte after the last of each word; ``between`` marks the bytes that part words."""
    inside = ~between[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[offsets] = False
    start = np.flatnonzero(after[:-1] & ~before[:-1])
    after[offsets] = False
    return start, np.flatnonzero(inside & ~after[1:]) + 1


def words(piece: Piece, lower: bool = False) -> Words:
    """``lower`` takes A to Z as a to z."""
    start, end = word_bounds(piece.data, piece.offsets)
    code = Sums(byte_codes(LOWER[piece.data] if lower else piece.data)).of(start, end)
    return Words(start, end, code, np.searchsorted(start, piece.offsets))


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row of each element, from the number of elements before each row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def signed(x: np.ndarray) -> np.ndarray:
    """As Spark's long, bit by bit."""
    return x.view(np.int64)
