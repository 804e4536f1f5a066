"""Words of a text as 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: Runs of letters, digits and non-ASCII characters in UTF-8, after lower-casing.
ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class WordHashes(dict):
    """Hash of each word, computed once while it is remembered; forgets everything when full."""

    def __init__(self, capacity: int = 60_000):
        super().__init__()
        self.capacity = capacity

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.capacity:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(self.hashed_part(word))
        return value

    def hashed_part(self, word: bytes) -> bytes:
        return word

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """A hash for each run of `size` words that lie `step` apart, in order; none if the text is shorter."""
    n = max(0, len(words) - (size - 1) * step)
    state = np.full(n, size * 1000 + step, np.uint64)
    for k in range(size):
        state ^= words[k * step : k * step + n]
        state *= _MIX
        state ^= state >> _SHIFT
    return state
