"""Vectorised word work on the UTF-8 bytes of Arrow string columns.

Every operator that counts, hashes or compares words reads whole texts through
:func:`pieces`, which cuts an Arrow column into runs of whole texts of about a
megabyte. Words, their hashes and their places are then NumPy arrays over the
run, so no Python code runs per word. Byte classes are exact for UTF-8: all
separators used here are ASCII, and no byte of a longer character is ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def byte_class(chars: bytes) -> np.ndarray:
    """A lookup table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~byte_class(b" \t\n\v\f\r")
_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 1 << 63, 256, np.uint64)
#: Codes under which A-Z equal a-z.
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_PLACES = _random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and ends in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


class Piece:
    """A run of whole texts: ``data`` bytes, ``ends[i]:ends[i + 1]`` the bytes of text i."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends = data, ends
        self.n = len(ends) - 1
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        self.edge = edge

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside`` bytes, never across two texts."""
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | self.edge[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | self.edge[1:-1]
        return np.flatnonzero(starts), np.flatnonzero(stops) + 1

    def per_text(self, places: np.ndarray) -> np.ndarray:
        """Offsets of each text's entries in an ascending array of byte places."""
        return np.searchsorted(places, self.ends)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Totals per text of a value per byte."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.ends[1:]] - total[self.ends[:-1]]

    def hashes(self, starts: np.ndarray, stops: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hashes of byte runs; equal runs have equal hashes wherever they stand."""
        power, inverse = _powers(1 << max(10, int(len(self.data)).bit_length()))
        codes = (_FOLDED if fold_case else _CODES)[self.data]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=total[1:])
        return mixed((total[stops] - total[starts]) * inverse[starts]
                     + (stops - starts).astype(np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return of(_BASE), of(_INVERSE)


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, Piece]]:
    """(first row, last row + 1, texts) of runs of whole texts of about ``size`` bytes."""
    data, at = string_buffers(column)
    first = 0
    while first < len(at) - 1:
        last = int(np.searchsorted(at, at[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(at) - 1)
        yield first, last, Piece(data[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; fewer words make one shingle, none none."""
    if 0 < len(words) < size:
        size = len(words)
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out += words[k:k + n] * _PLACES[k]
    return mixed(out)
