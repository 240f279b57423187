"""Hashed words and shingles of a text."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np


class WordHashes(dict):
    """64-bit hashes of words, the same in every process; forgets when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 50_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_KNOWN = WordHashes()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words of the whole text.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A shorter text has its whole sequence as its only shingle; a null text
    or one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_KNOWN.__getitem__, found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : len(found) - width + 1 + k]) * _STEP
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
