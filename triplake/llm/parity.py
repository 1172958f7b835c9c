"""Parity sketches of shingle sets, and the bounds implied by a Jaccard similarity threshold.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets flip the same
bits in both sketches, so the Hamming distance is at most the size of the symmetric difference. The
full sketch is very wide and sparse, so it is used in two compact forms that preserve this bound:
per-block fingerprints, and a folded sketch with a few bits per shingle.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from triplake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    sorted_unique,
    concat_ranges,
)

_MIN_BLOCKS = 64
# Use more blocks than the pigeonhole principle requires so the most frequent ones can be skipped.
_SPARE_BLOCKS = 1.4
_FOLDED_BITS_PER_SHINGLE = 4


def shingle_sets(
    words: np.ndarray,
    word_counts: np.ndarray,
    n: int,
    ngram_fn: Callable[[np.ndarray, int], np.ndarray],
) -> list[np.ndarray]:
    """Return the sorted, distinct `n`-word shingles of each text.

    `words` holds the encoded words of all texts, `word_counts` gives each text's length, and
    `ngram_fn` combines words into n-grams. A non-empty text shorter than `n` words has one shingle.
    """
    offsets = lengths_to_offsets(np.maximum(word_counts, n))
    padded = np.zeros(offsets[-1], words.dtype)
    padded[concat_ranges(offsets[:-1], word_counts)] = words
    shingles = ngram_fn(padded, n)
    stops = np.where(word_counts > 0, offsets[1:] - n + 1, offsets[:-1])
    return [sorted_unique(shingles[start:stop]) for start, stop in zip(offsets, stops)]


def folded_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's folded sketch as a row of 64-bit words, sized for the largest set."""
    num_bits = 64 * (_FOLDED_BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1)
    flip_counts = (
        np.bincount((mix64(hashes) % num_bits).astype(np.int64), minlength=num_bits)
        for hashes in sets
    )
    return np.stack([np.packbits(counts & 1).view(np.uint64) for counts in flip_counts])


class BandSketch(NamedTuple):
    """A set's non-empty blocks in one size band. A similar set shares at least `needed` of them."""

    band: int
    blocks: np.ndarray
    needed: int


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an exact fraction."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def max_difference(self, combined_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the threshold."""
        return combined_size * (self.of - self.shared) // (self.of + self.shared)

    def sketches(self, hashes: np.ndarray) -> Iterator[BandSketch]:
        """Yield sketches of a sorted, non-empty set for its size band and those of larger matches.

        Band `b` covers sizes up to `2 ** b`, and two sets are compared in the larger set's band.
        The number of differing blocks is at most the number of differing shingles, so all other
        blocks match. Sets with too few non-empty blocks to guarantee a match get a shared sentinel
        block.
        """
        size = len(hashes)
        max_match_size = size * self.of // self.shared
        for band in range(
            (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            num_blocks = max(
                _MIN_BLOCKS, int(_SPARE_BLOCKS * self.max_difference(2 << band))
            )
            block_starts = np.flatnonzero(
                run_start_mask((hashes >> 32) * num_blocks >> 32)
            )
            blocks = np.bitwise_xor.reduceat(hashes, block_starts)
            min_overlap = len(blocks) - self.max_difference(
                size + min(max_match_size, 1 << band)
            )
            if min_overlap < 1:
                blocks = np.append(blocks, np.uint64(0))
            yield BandSketch(band, mix64(blocks + band), max(min_overlap, 1))
