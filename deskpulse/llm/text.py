"""Words and their hashes, as the operators' tasks use them.

Words are maximal runs of characters other than ASCII white space
(`[^\\x20\\x09-\\x0D]+`), which is exactly how `bytes.split()` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Distinct words whose hashes a worker keeps at hand before it starts afresh.
CACHED_WORDS = 400_000

PUNCTUATION = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words by their spelling, kept while a worker meets them again."""

    def __init__(self, normal: Callable[[bytes], bytes] | None = None) -> None:
        super().__init__()
        self.normal = normal

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        form = self.normal(word) if self.normal else word
        value = self[word] = xxhash.xxh3_64_intdigest(form) if form else 0
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """A 64-bit hash of every word, in order; 0 where nothing is left of one."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def bare(word: bytes) -> bytes:
    """A word in lower case (A-Z) without the punctuation around it."""
    return word.lower().strip(PUNCTUATION)


bare_words = WordHashes(bare)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8. Null has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal, different ones different."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of `n` consecutive words; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, n):
        total = total * _MULTIPLIER + hashes[i:i + count]
    return scramble(total)
