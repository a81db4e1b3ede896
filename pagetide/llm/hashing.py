"""Vectorised 64-bit hashing of words and their n-grams, for use inside tasks."""

from itertools import chain

import numpy as np
import xxhash

from pagetide.llm.words import iter_word_chunks

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one onto values that look independent."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    every_word = chain.from_iterable(iter_word_chunks(text))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, every_word), np.uint64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of `n` hashes. Fewer than `n`, but not none, are one run."""
    n = max(min(n, len(hashes)), 1)
    count = len(hashes) - n + 1
    combined = hashes[:count]
    for offset in range(1, n):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return combined


def ranks_within(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each of the sizes, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
