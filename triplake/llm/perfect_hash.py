"""A minimal perfect hash function that maps n distinct keys one-to-one to indices 0 to n - 1.

Implements the cascade from Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets" (2017). Each level is a bit array. Keys that hash without a collision are assigned to that
level, and colliding keys move on to the next. A key's index is its rank, the number of set bits
before its own. A lookup visits 1.6 levels on average, regardless of the number of keys.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from triplake.llm.arrays import lengths_to_offsets, mix64

# One 64-bit word of a level, and the number of set bits in all preceding words.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<i8")])

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    level_words: list[int]
    words: np.ndarray


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) + column.astype(np.uint64))
    return (hashes % (64 * num_words)).astype(np.int64)


def build(keys: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash from an integer matrix with one distinct key per row."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("the keys of a perfect hash function must be distinct")
    levels: list[np.ndarray] = []
    while len(keys):
        num_words = _BITS_PER_KEY * len(keys) // 64 + 1
        positions = _bit_positions(keys, len(levels), num_words)
        has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        keys = keys[~has_single_key[positions]]
    bits = np.concatenate([np.empty(0, "<u8"), *levels])
    words = np.empty(len(bits), WORD_DTYPE)
    words["bits"], words["rank"] = bits, lengths_to_offsets(np.bitwise_count(bits))[:-1]
    return PerfectHash([len(level) for level in levels], words)


def lookup_indices(
    keys: np.ndarray,
    level_words: list[int],
    read_words: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the index of each key. An unknown key maps to -1 or to another key's index.

    `read_words` fetches words by position, either from memory or directly from a file.
    """
    indices = np.full(len(keys), -1)
    pending, word_offset = np.arange(len(keys)), 0
    for level, num_words in enumerate(level_words):
        if not len(pending):
            break
        positions = _bit_positions(keys[pending], level, num_words)
        words = read_words(word_offset + positions // 64)
        mask = np.uint64(1) << (positions % 64).astype(np.uint64)
        found = (words["bits"] & mask) != 0
        indices[pending[found]] = (
            words["rank"] + np.bitwise_count(words["bits"] & (mask - 1))
        )[found]
        pending = pending[~found]
        word_offset = word_offset + num_words
    return indices
