"""Texts of an Arrow batch as flat numpy arrays: bytes, words, shingles and MinHash values.

A word is a run of ASCII letters and digits and of non-ASCII characters, in lower case.  Hashes are
polynomials over the word's bytes, read off prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
SLICE_BYTES = 1 << 20

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", *range(128, 256)]] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in a row, and the offsets of its texts in them.  Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def small_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into (first row, texts) of about ``limit`` bytes; a longer text stands alone."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a well-known public hash function)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    return _powers(base, 1 << max(20, int(n).bit_length()))[:n]


class Words:
    """Where the words of many texts begin and stop, and hashes of any spans of their bytes."""

    def __init__(self, texts: pa.Array, word_byte: np.ndarray = _WORD_BYTE, lower: bool = True) -> None:
        data, ends = utf8(pc.utf8_lower(texts.cast(pa.large_string())) if lower else texts)
        n = len(data)
        inside = word_byte[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        borders = ends[(ends > 0) & (ends < n)]
        begins[borders], stops[borders - 1] = inside[borders], inside[borders - 1]
        self.begin, self.stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.ends = np.searchsorted(self.begin, ends)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self._sums[1:])

    def hashes(self, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span."""
        scale = powers(BASE_INVERSE, len(self._sums))[begin]
        return mix((self._sums[stop] - self._sums[begin]) * scale + (stop - begin).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offsets of the texts in them."""
    words = Words(texts)
    return words.hashes(words.begin, words.stop), words.ends


def ngram_hashes(words: np.ndarray, ends: np.ndarray, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words within a text, and the offsets of the texts in them.

    With ``short``, a text of fewer words has one run of all its words; a text without words has none.
    """
    counts = np.diff(ends)
    few = np.flatnonzero((counts > 0) & (counts < n)) if short else np.empty(0, np.int64)
    sizes = np.maximum(counts - n + 1, 0)
    sizes[few] = 1
    out_ends = np.concatenate(([0], np.cumsum(sizes)))
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    weights = powers(BASE, n + 1)[1:]
    runs = np.zeros(len(words), np.uint64)
    for k in range(n):
        runs += padded[k : k + len(words)] * weights[k]
    keep = np.arange(len(words)) - np.repeat(ends[:-1], counts) < np.repeat(sizes, counts)
    for row in few:
        first = ends[row]
        runs[first] = (words[first : ends[row + 1]] * weights[: counts[row]]).sum(dtype=np.uint64)
    return mix(runs[keep]), out_ends


def distinct_per_text(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their offsets."""
    sets = [np.unique(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    sizes = np.fromiter((len(s) for s in sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else values[:0]), np.concatenate(([0], np.cumsum(sizes)))


def minhash(values: np.ndarray, ends: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """(texts, size) MinHash values of 32 bits; texts without values get the largest one."""
    factors = np.random.default_rng(seed).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full((len(ends) - 1, size), 2**32 - 1, dtype=np.uint32)
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        first = ends[full]
        for k, factor in enumerate(factors):
            out[full, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), first)
    return out
