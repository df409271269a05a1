"""Hashes of words and word sequences for whole Arrow text columns at once.

A prefix sum of ``table[byte] * BASE**position`` gives the hash of any slice of
the text by one subtraction, and the same holds for sequences of words. All
arithmetic is modulo 2**64; a final mix spreads the result over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Each byte with A-Z lowered.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
#: ASCII other than letters and digits.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    h = h + np.uint64(salt)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """``base**0 .. base**(n-1)``, extended when a longer text needs more."""

    def __init__(self, base: np.uint64):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = self.known[-1] * self.base
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:n]


UP, DOWN = _Powers(BASE), _Powers(BASE_INVERSE)


def slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair; equal content, equal hash."""
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * UP.upto(len(values)), dtype=np.uint64)])
        return mix((sums[ends] - sums[starts]) * DOWN.upto(len(values) + 1)[starts], salt)


@dataclass
class Words:
    """Words of some consecutive texts. ``first[i]:first[i+1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return slices(BYTE_VALUES[self.data], self.starts, self.ends)


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(from row, to row, bytes, offsets)`` of parts of about ``most`` bytes; never splits a text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        to = min(to, len(column))
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes outside ``separators``, cut at text boundaries."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    edge = edge[inside[edge] & inside[edge + 1]]  # a word would run on into the next text
    begins[edge] = finishes[edge] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
