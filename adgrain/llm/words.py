"""Words of a text, their hashes, and hashes of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15  # odd, so that no hash loses bits when it is multiplied
#: Distinct words a task remembers before it starts afresh; bounds its memory.
REMEMBERED = 400_000
#: Longer words are not remembered: text without spaces is full of them, and they seldom come again.
LONGEST_REMEMBERED = 100


class Remembered(dict):
    """A dict that computes missing values with ``compute`` and holds at most ``limit``, none of a long key."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class WordHashes(Remembered):
    """64-bit hashes of words given as bytes."""

    def __init__(self):
        super().__init__(xxhash.xxh64_intdigest)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """The stretches between ASCII white space, as UTF-8; none for null."""
    return text.encode().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with their bits spread, so that the smallest is a random choice."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word.

    Hashes of 1, 2, 4, ... words are doubled, and those that add up to
    ``length`` are joined.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, size, doubled = np.zeros(count, np.uint64), 0, 1, hashes
    while True:
        if length & size:
            total += doubled[done : done + count] * np.uint64(pow(BASE, done, 2**64))
            done += size
        if done == length:
            return mixed(total)
        doubled = doubled[:-size] + doubled[size:] * np.uint64(pow(BASE, size, 2**64))
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a run of ``length`` words that begins where ``starts`` is true."""
    change = np.zeros(count + 1, np.int64)
    begin = np.flatnonzero(starts)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + length, -1)
    return np.cumsum(change[:-1]) > 0
