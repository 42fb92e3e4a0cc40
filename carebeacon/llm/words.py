"""Vectorised word hashing over Arrow string columns, for use inside tasks.

A word is a run of ASCII letters and digits and of all characters beyond ASCII;
the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20_11))
_BYTE_CODE = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Powers:
    """Powers of the hash base and of its inverse, extended to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                table = np.full(size, base, dtype=np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table))


_POWERS = Powers()


class RollingHash:
    """Hashes of any substrings of ``data`` from one pass over its bytes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _BYTE_CODE) -> None:
        _POWERS.reach(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * _POWERS.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _POWERS.down[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes, in order of its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * _POWERS.down[:n])


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and where each text starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of a run of texts: hash, first byte and end of each; text i has
    the words from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words within one text."""
        n = max(len(self.hashes) - length + 1, 0)
        begin = np.arange(n)
        left = np.repeat(self.first[1:], self.counts)[:n] - begin
        begin = begin[left >= length]
        combined = np.zeros(len(begin), dtype=np.uint64)
        for j in range(length):
            combined = combined * _BASE + self.hashes[begin + j]
        return begin, mix(combined)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of texts laid end to end."""
    inside = IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = True, True
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    start, end = bounds[:-1], bounds[1:]
    is_word = inside[start]
    start, end = start[is_word], end[is_word]
    return Words(RollingHash(LOWER[data]).of(start, end), start, end,
                 np.searchsorted(start, offsets))
