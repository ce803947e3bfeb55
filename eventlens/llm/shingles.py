"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Odd multipliers, one per place in a shingle, so that the order of words counts.
_PLACES = [np.uint64(2 * xxhash.xxh3_64_intdigest(str(i)) % 2 ** 64 | 1) for i in range(SHINGLE_WORDS)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Shingle sets of texts; word hashes are kept between texts."""

    def __init__(self, words: int = SHINGLE_WORDS, cached: int = 1_000_000):
        self._width, self._cached = words, cached
        self._hash = _WordHashes()

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct runs of words in ``text`` (in lower case, A-Z; split at
        ASCII white space), or all its words as one run if they are fewer."""
        words = (text or "").encode().lower().split()
        if len(self._hash) > self._cached:
            self._hash.clear()
        hashes = np.fromiter(map(self._hash.__getitem__, words), np.uint64, len(words))
        runs = max(len(words) - self._width + 1, min(len(words), 1))
        total = np.full(runs, min(len(words), self._width), np.uint64)
        for i in range(min(len(words), self._width)):
            total += hashes[i:i + runs] * _PLACES[i]
        total = np.sort(_mixed(total))
        return total[np.concatenate(([True], total[1:] != total[:-1]))] if runs else total
