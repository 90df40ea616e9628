"""Words of many texts at once, as positions and hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240229)
#: A random number for each byte, for each place in a word, and for each word of a sequence.
BYTE = _SEED.integers(1, 2**64, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)

UPPER = np.arange(65, 91)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[UPPER] += 32

#: Bytes between words: white space only, or all of ASCII but letters and digits.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.arange(256) < 0x80
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


class Piece(NamedTuple):
    """Some rows of a batch; row i has the bytes offsets[i]:offsets[i + 1] of data."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """start and end: bytes of each word in data; rows: words before each row, and in all."""

    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    hash: np.ndarray


def pieces(texts: pa.Array, size: int = 1 << 20) -> Iterator[Piece]:
    """The rows of a string column in runs of about ``size`` bytes, a longer row alone; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = STEP) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(piece: Piece, between: np.ndarray, fold: bool) -> Words:
    """The words of each row; with ``fold``, A-Z hash like a-z."""
    data, offsets = piece.data, piece.offsets
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return Words(start, end, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    length = end - start
    at = np.flatnonzero(inside)
    first = np.cumsum(length) - length  # of each word among the bytes inside words
    code = BYTE[FOLD] if fold else BYTE
    place = np.arange(len(at)) - np.repeat(first, length)
    sums = np.add.reduceat(code[data[at]] * powers(int(length.max()))[place], first)
    return Words(start, end, np.searchsorted(start, offsets), mixed(sums))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive word hashes (or bytes' codes), by the place of the first."""
    out, done, part, size, step = np.zeros(len(hashes), np.uint64), 0, hashes, 1, STEP
    while size <= n <= len(hashes):  # put together from runs of 1, 2, 4, ...
        if n & size:
            m = len(hashes) - done - size + 1
            out = out[:m] * step + part[done : done + m]
            done += size
        part = part[:-size] * step + part[size:]
        size, step = 2 * size, np.uint64(int(step) ** 2 % 2**64)
    return mixed(out) if n <= len(hashes) else out[:0]


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` consecutive values, by the place of the first."""
    least, size = values, 1
    while 2 * size <= n:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    m = max(0, len(values) - n + 1)
    return np.minimum(least[:m], least[n - size : n - size + m])
