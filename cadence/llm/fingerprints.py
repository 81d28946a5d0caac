"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``GRAM`` code points of a text is hashed. Of each ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost one if several are equal, together with its
place. Two texts that share a run of ``GRAM + WINDOW - 1`` code points therefore share a
kept hash, wherever the run stands, and no match shorter than ``GRAM`` is ever reported.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 12
WINDOW = 16
#: Code points hashed at once, which bounds the memory that one very long text takes.
SLICE = 1 << 20

FINGERPRINT_TYPE = "array<struct<hash: bigint, place: bigint>>"
_STRUCT = pa.struct([("hash", pa.int64()), ("place", pa.int64())])
_BASE = 0x9E3779B97F4A7C15
#: Powers of the base, one for each power of two as the length of a run.
_POWERS = {1 << k: np.uint64(pow(_BASE, 1 << k, 1 << 64)) for k in range(20)}
#: Low bits of a key that hold a place within a slice; the bits above are the hash.
_PLACE_BITS = np.uint64(21)
_LAST_PLACE = np.uint64((1 << 21) - 1)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """43-bit hashes of all runs of ``gram`` codes: polynomials joined from runs of half the length."""
    run, size = codes.astype(np.uint64) + np.uint64(1), 1
    total, done = None, 0
    while True:
        if gram & size:
            n = len(codes) - done - size + 1
            total = run if total is None else total[:n] * _POWERS[size] + run[done:done + n]
            done += size
        if 2 * size > gram:
            break
        run = run[:-size] * _POWERS[size] + run[size:]
        size *= 2
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total >> _PLACE_BITS


def window_minima(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the smallest hash of every window, the rightmost of equal ones, each place once.

    A hash and its place counted from the right are one number, so plain minima settle ties.
    """
    window = min(window, len(hashes))
    least = (hashes << _PLACE_BITS) | (_LAST_PLACE - np.arange(len(hashes), dtype=np.uint64))
    size = 1
    while 2 * size <= window:
        least = np.minimum(least[size:], least[:-size])
        size *= 2
    if size < window:
        least = np.minimum(least[window - size:], least[:size - window])
    first = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=first[1:])
    least = least[first]
    return (least >> _PLACE_BITS).astype(np.int64), (_LAST_PLACE - (least & _LAST_PLACE)).astype(np.int64)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their places in the text, in order of place. A text shorter than ``gram`` is one gram."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    kept_hashes, kept_places = [], []
    for start in range(0, max(1, len(codes) - gram - window + 2), SLICE):
        hashes, places = window_minima(gram_hashes(codes[start:start + SLICE + gram + window - 2], gram), window)
        places += start
        repeated = int(bool(kept_places) and kept_places[-1][-1] == places[0])
        kept_hashes.append(hashes[repeated:])
        kept_places.append(places[repeated:])
    return np.concatenate(kept_hashes), np.concatenate(kept_places)


def fingerprinter(gram: int = GRAM, window: int = WINDOW) -> Callable[[Column | str], Column]:
    """A column function: text to its kept ``(hash, place)`` pairs in order of place.

    Null and empty texts have no pairs. Texts of any length are read whole. Equal texts
    have equal pairs. The function reads nothing but its column, so other columns may
    have any names, and an empty table stays empty.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")

    @F.arrow_udf(FINGERPRINT_TYPE)
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [winnow(text.as_py() or "", gram, window) for text in texts]
        ends = np.concatenate(([0], np.cumsum([len(h) for h, _ in found], dtype=np.int64)))
        hashes, places = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
        pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], fields=list(_STRUCT))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)

    return fingerprint


def likeness(one: Column, other: Column) -> Column:
    """Shared share of all distinct hashes of two fingerprints, 0 to 1; two empty ones are equal."""
    a, b = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))


def digest(fingerprint: Column) -> Column:
    """A short text that is equal for equal fingerprints."""
    return F.lower(F.hex(F.xxhash64(fingerprint, F.size(fingerprint))))
