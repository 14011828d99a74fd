"""Words of whole texts as 64-bit hashes, computed over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All of these are ASCII, so cutting UTF-8 bytes cuts characters nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 2_000_000
BLOCK_BYTES = 1 << 18

_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(31))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as were asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            def powers(base: int) -> np.ndarray:
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Words:
    """The words of consecutive texts: word w of text i has an index in [first[i], first[i + 1])."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows inside one text, and the index of each one's first word."""
        if len(self.hashes) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        many = len(self.hashes) - n + 1
        keys = np.zeros(many, np.uint64)
        for place in range(n):
            keys += self.hashes[place:place + many] * _PLACES[place]
        last = np.repeat(self.first[1:], self.counts)[:many]
        at = np.flatnonzero(np.arange(many) + n <= last)
        return mix(keys[at]), at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a string column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), offsets


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[slice]:
    """Consecutive texts of about ``limit`` bytes together; a longer text stands alone."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A to Z."""
    data, offsets = text_bytes(texts)
    codes = _LOWER_CODES if lower else _CODES
    low, high = int(offsets[0]), int(offsets[-1])
    hashes, starts, ends = [], [], []
    while low < high:
        stop = _cut(data, offsets, low + BLOCK_BYTES, high)
        block = data[low:stop]
        word = _IS_WORD[block]
        borders = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, stop)] - low
        before = np.empty(len(word), bool)
        before[0], before[1:] = False, word[:-1]
        before[borders] = False
        start = np.flatnonzero(word & ~before)
        after = np.empty(len(word), bool)
        after[-1], after[:-1] = False, word[1:]
        after[borders[borders > 0] - 1] = False
        end = np.flatnonzero(word & ~after) + 1
        up, down = _powers.upto(len(block))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * up, out=total[1:])
        hashes.append(mix((total[end] - total[start]) * down[start]))
        starts.append(start + low)
        ends.append(end + low)
        low = stop
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), starts,
                 np.concatenate(ends) if ends else np.zeros(0, np.int64),
                 np.searchsorted(starts, offsets), offsets, data)


def _cut(data: np.ndarray, offsets: np.ndarray, stop: int, high: int) -> int:
    """The first place from ``stop`` on where no word is cut."""
    if stop >= high:
        return high
    border = int(offsets[np.searchsorted(offsets, stop)])
    step = 4096
    while stop < border:
        spaces = np.flatnonzero(~_IS_WORD[data[stop:min(stop + step, border)]])
        if len(spaces):
            return stop + int(spaces[0])
        stop, step = stop + step, step * 2
    return border
