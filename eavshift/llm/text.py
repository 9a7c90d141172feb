"""Words and word n-grams of Arrow text columns, hashed with whole-column array operations.

A word is a run of bytes other than the six ASCII white-space characters
(space and \\x09 to \\x0D), with A-Z lower-cased. Hashes are 64-bit and depend
only on the bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
HASHED_WORDS = 1 << 14  # words that are hashed at a time

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.RandomState(7).randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_ORDER = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    return _powers(base, 1 << max(n - 1, 1).bit_length())[:n]


class RunHashes:
    """Hashes of any run of an array of unsigned 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, len(codes)), out=self.total[1:])
        self.inverse = powers(_INVERSE, len(codes) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def all_of(self, size: int) -> np.ndarray:
        """The hashes of all runs of ``size`` codes."""
        n = max(len(self.total) - size, 0)
        return mix((self.total[size:] - self.total[:n]) * self.inverse[:n])


def word_hashes(data: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from ``starts`` to ``ends``, of HASHED_WORDS at a time; ``codes`` has a number for each byte."""
    parts = [(starts[i:i + HASHED_WORDS], ends[i:i + HASHED_WORDS]) for i in range(0, len(starts), HASHED_WORDS)]
    return np.concatenate([np.zeros(0, np.uint64), *[
        RunHashes(codes[data[a[0]:b[-1]]]).of(a - a[0], b - a[0]) for a, b in parts]])


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``most`` bytes each; one longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one byte array, and each text's start in it with the end last; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[first[0]:first[-1]], first - first[0]


def words(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start, with the end last."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    letter = np.zeros(n + 2, bool)
    letter[1:-1] = ~_SPACE[data]
    starts, ends = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
    cuts = first[(first > 0) & (first < n)]
    starts[cuts] = letter[1:-1][cuts]
    ends[cuts - 1] = letter[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return word_hashes(data, _BYTE_CODE, starts, ends + 1), np.searchsorted(starts, first)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in order, and where each text's start, with the end last.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    full = np.maximum(counts - size + 1, 0)
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = rolled * _ORDER + hashes[i:i + len(rolled)]
    keep = np.ones(len(rolled), bool)
    for back in range(1, size):  # runs that would reach into the next text
        at = first[1:] - back
        at = at[(at >= first[:-1]) & (at < len(rolled))]
        keep[at] = False
    each = full.copy()
    each[short] = 1
    bounds = np.concatenate(([0], np.cumsum(each)))
    out = np.zeros(bounds[-1], np.uint64)
    whole = np.ones(len(out), bool)
    whole[bounds[short]] = False
    out[whole] = mix(rolled[keep])
    for d in short:
        h = np.uint64(0)
        with np.errstate(over="ignore"):
            for w in hashes[first[d]:first[d + 1]]:
                h = h * _ORDER + w
            out[bounds[d]] = mix(np.array([h + np.uint64(counts[d])]))[0]
    return out, bounds
