"""Vectorized word splitting and word n-grams. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split
from xxhash import xxh3_64_intdigest

from triplake.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from triplake.llm.batches import texts_to_buffer

WHITESPACE = r"\x20\x09-\x0D"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_words(text: Column | str) -> Column:
    """Split text into a Spark array of words. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE}]"), "")


class WordOffsets:
    """Byte offsets of the words in `data`, the concatenated bytes of an Arrow array of texts.

    Text `i` contains words `first[i]` to `first[i + 1]`, exclusive. `normalize` is applied before
    splitting and must map bytes one for one, like `bytes.lower`.
    """

    def __init__(
        self, texts: pa.Array, normalize: Callable[[bytes], bytes] = bytes
    ) -> None:
        data, self.bounds = texts_to_buffer(texts)
        self.data = normalize(data)
        byte_values = np.frombuffer(self.data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        continues_word = np.zeros(len(byte_values) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processing eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        hashes = mix64(lengths)
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def assign_word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode single-spaced texts, returning 1-based word ids and per-text word counts."""
    words = pc.split_pattern(texts, " ")
    word_ids = (
        words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    return word_ids, words.value_lengths().to_numpy()


def find_ngram_starts(word_counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every n-gram, given per-text word counts."""
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    return np.repeat(np.arange(len(word_counts)), ngram_counts), concat_ranges(
        lengths_to_offsets(word_counts)[:-1], ngram_counts
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of `n` word hashes."""
    ngram_count = max(len(hashes) - n + 1, 0)
    combined = hashes[:ngram_count].copy()
    for offset in range(1, n):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[offset : offset + ngram_count]
    return mix64(combined)


def ngram_ranks(numbers: np.ndarray, n: int) -> np.ndarray:
    """Rank each n-gram of the word ids in `numbers`; ranks match if and only if the n-grams do.

    Uses prefix doubling: each pass sorts pairs of shorter n-gram ranks, doubling the prefix length.
    """
    ranks, prefix_length = numbers, 1
    while prefix_length < n:
        step = min(prefix_length, n - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks
