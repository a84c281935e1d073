"""Words of a text and 64-bit hashes of words and of runs of words, as numpy arrays.

A word is a run of bytes other than the ASCII blanks (space, and 9 to 13), so
texts are handled as UTF-8 bytes: ``bytes.split`` cuts exactly there, and
``bytes.lower`` changes only A to Z.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses no bits


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n neighbouring words; empty when there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = hashes[:count].copy()
    for i in range(1, n):
        rolled = rolled * _STEP + hashes[i : i + count]
    return mixed(rolled)


def shingle_set(text: bytes | None, n: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct n-word shingles of a text, A to Z lower-cased.

    A text of fewer words counts as one shingle; no text, or one without words, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    return np.unique(ngram_hashes(hashes, min(n, len(words))))
