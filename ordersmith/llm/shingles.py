"""Word shingles of a text as 64-bit hashes.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z in lower case. A text with fewer
words than a shingle has counts as one shingle of all its words.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def shingle_sequence(text: bytes | None, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of a UTF-8 text, in text order."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    mixed = np.full(count, len(words) if len(words) < width else width, np.uint64)
    for offset in range(min(width, len(words))):
        mixed = (mixed ^ hashes[offset : offset + count]) * _MIX
        mixed ^= mixed >> _SHIFT
    return mixed


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending."""
    ordered = np.sort(shingle_sequence(text, width))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


class Permutations:
    """``count`` random orders of the hash values, for MinHash minima."""

    def __init__(self, count: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = random.integers(0, 2**32, count, np.uint32)

    def minima(self, hashes: np.ndarray, block: int = 512) -> np.ndarray:
        """The smallest value of a non-empty set under each order, found in
        blocks, so that very long texts need no more memory."""
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(values), block):
            part = values[None, start : start + block] * self.factors[:, None] + self.offsets[:, None]
            np.minimum(least, part.min(axis=1), out=least)
        return least
