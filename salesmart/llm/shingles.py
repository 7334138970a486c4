"""Word shingles of texts as 64-bit hash sets, and MinHash signatures of them.

These helpers run inside Spark tasks on one text at a time. Words are what
stands between ASCII white space after lower-casing A-Z; both steps work on the
UTF-8 bytes, where no byte of a longer character can be mistaken for them.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordHashes(dict):
    """Remembers the hash of each word seen by a task; starts over at
    ``most`` words so that its memory stays bounded."""

    most = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, words_seen: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the 5-word shingles of a UTF-8 text.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words_seen.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    rows = len(words) - size + 1
    mixed = np.full(rows, size, np.uint64)
    for i in range(size):
        mixed *= _STEP
        mixed += hashes[i:i + rows]
    mixed ^= mixed >> _HALF
    mixed *= _MIX
    mixed ^= mixed >> _HALF
    return np.unique(mixed)


def minhash_factors(count: int, seed: int) -> np.ndarray:
    """``count`` odd 32-bit factors drawn from a seed."""
    return np.random.default_rng(seed).integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1)


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of ``factor * shingle`` (upper 32 bits of each shingle,
    modulo 2**32) for every odd factor; long texts are taken in blocks."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    values = (shingles >> _HALF).astype(np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(low, (factors[:, None] * values[start:start + 1024]).min(axis=1), out=low)
    return low


def set_key(shingles: np.ndarray) -> bytes:
    """128-bit name of a shingle set; equal sets have equal names."""
    return xxhash.xxh3_128_digest(shingles.tobytes())
