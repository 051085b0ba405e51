"""Words and word shingles of whole texts as 64-bit hashes, for a batch of texts at a time in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Texts are hashed in blocks of about this many bytes, so memory does not follow the batch size.
BLOCK_BYTES = 1 << 20
WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BASE = U64(0x9E3779B97F4A7C15)
BASE_INVERSE = U64(pow(int(BASE), -1, 1 << 64))


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, U64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code per byte; with ``lower``, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=U64) * BASE)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


LOWER, EXACT = byte_codes(True), byte_codes(False)


class Prefixes:
    """Hashes of any byte range of one buffer in constant time each."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        size = (len(data) // BLOCK_BYTES + 2) * BLOCK_BYTES  # few sizes, so the powers are seldom made anew
        self.inverse = powers(int(BASE_INVERSE), size)
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(codes[data] * powers(int(BASE), size)[: len(data)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(U64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes each; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of bytes other than space and 0x09-0x0D."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    Case of A-Z is ignored. A text with fewer words than a shingle has one
    shingle, its whole word sequence; a text without words has none.
    """
    data, offsets = utf8(column)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        starts, ends, row = word_ranges(part, own)
        hashes = Prefixes(part, LOWER).ranges(starts, ends)
        counts = np.bincount(row, minlength=last - first)
        at = np.concatenate(([0], np.cumsum(counts)))
        rolled = sequence_hash([hashes[j : len(hashes) - words + 1 + j] for j in range(words)])
        for i in range(last - first):
            n = at[i + 1] - at[i]
            if n >= words:
                yield np.unique(rolled[at[i] : at[i + 1] - words + 1])
            else:
                yield sequence_hash([hashes[at[i] + j : at[i] + j + 1] for j in range(n)])


def sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per position for the sequence of hashes standing there in ``parts``."""
    if not parts:
        return np.zeros(0, U64)
    total = np.full(parts[0].shape, U64(len(parts)))
    for x in parts:
        total = mix(total * BASE + x)
    return total
