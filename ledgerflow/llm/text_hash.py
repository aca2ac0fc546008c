"""Vectorised hashing of words and substrings, over blocks of documents.

Texts arrive in Arrow batches. ``blocks`` cuts them into blocks of half a million characters, so the work arrays stay
small whatever the batch holds; only a single longer text makes a larger block.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 500_000
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU library only
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n; kept between calls."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class Substrings:
    """Hashes of any substrings of one sequence of bytes or code points, each in constant time."""

    def __init__(self, codes: np.ndarray):
        values = _CODES[codes] if codes.dtype == np.uint8 else mix(codes + np.uint64(1))
        values *= _power(_MULTIPLIER, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shifted = (self._sums[end] - self._sums[start]) * _power(_INVERSE, len(self._sums))[start]
        return mix(shifted + (end - start).astype(np.uint64))


def release_memory() -> None:
    """Give freed memory back to the system. Workers wait for their next task, and other processes need it meanwhile."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of an Arrow string array that hold about ``BLOCK_BYTES`` each; every row is in one range."""
    sizes = np.cumsum(np.diff(_offsets(texts)))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
        yield start, stop
        start = stop
    release_memory()


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a block, and where each text begins (one more entry than texts). A null text is empty."""
    texts = texts.fill_null("")
    bounds = _offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(codes: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are no separators; the end of a text ends a run."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~separators[codes]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(codes))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def lowered(codes: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters."""
    return _LOWER[codes]


def word_hashes(texts: pa.Array, lower: bool = True, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and for each text where its words begin (one more entry than texts).

    Words are runs of anything but separators: spaces and the control characters 0x09 to 0x0D, unless given. A null text
    has no words.
    """
    codes, bounds = encoded(texts)
    start, end = word_spans(codes, bounds, separators)
    return Substrings(lowered(codes) if lower else codes).hash(start, end), np.searchsorted(start, bounds)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as the only one; a text without words has none.
    """
    words, begin = word_hashes(texts)
    joined = words[:max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        joined = mix(joined * np.uint64(_MULTIPLIER) + words[k:k + len(joined)])
    for a, b in zip(begin[:-1], begin[1:]):
        if b - a >= size:
            yield np.unique(joined[a:b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole]) * np.uint64(_MULTIPLIER) + w)[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)
