"""Pack documents into training sequences in order, minimising padding and split penalties."""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)

from triplake.llm.arrays import sorted_unique
from triplake.llm.batches import Batches, blocks, batches_to_rows
from triplake.llm.ranges import range_partition_by_id
from triplake.llm.tokenizer import Encoder, pack_token_ids

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)
# Matches a token that ends a sentence or a line.
_SENTENCE_END = re.compile(r"""([.!?…。！？]["'”’»)\]]*|\n) *$""")


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, in padding tokens. Splits between documents cost 0."""

    between_sentences: int = 8
    inside_sentence: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.between_sentences <= self.inside_sentence:
            raise ValueError(
                "a cut inside a sentence must cost the most, and none less than 0"
            )


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 1024,
    penalties: SplitPenalties = SplitPenalties(),
    range_bytes: int = 32 << 20,
    segment_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack `docs` into sequences of at most `length` tokens, returning one row per document piece.

    Each document is encoded with the `tokenizer` definition and terminated with `end_id`; null or
    empty text produces only `end_id`. Every token appears exactly once. A piece has `doc_id`,
    `doc_tokens`, its `start` in the document, its `length`, its `ids` as little-endian 32-bit
    integers, and its `offset` in the sequence `sequence_id`. Sorting pieces by sequence and offset
    gives the documents in id order, nulls first. Rows are not deduplicated. Sequence ids are
    increasing but not consecutive.

    Tasks process id ranges of about `range_bytes` and optimise the splits for one segment of
    `segment_bytes` at a time. Sequences never span segments, which with the defaults adds a few
    hundred padding tokens per segment of over a million. The result is independent of partitioning.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    settings = {
        "length": length,
        "penalties": penalties,
        "segment_bytes": segment_bytes,
    }
    return range_partition_by_id(docs, range_bytes).mapInArrow(
        partial(_pack_partition, tokenizer=tokenizer, end_id=end_id, **settings),
        _PIECE_SCHEMA,
    )


def padded_sequences(pieces: DataFrame, pad_id: int, length: int = 1024) -> DataFrame:
    """Assemble the output of `pack` into padded training sequences, one per row.

    `length` must match the value passed to `pack`. `ids` contains exactly `length` little-endian
    32-bit integers: `n_tokens` document tokens, right-padded with `pad_id`. `doc_ids` and `offsets`
    give each piece's document and start position, for building per-document attention masks. An
    oversized sequence fails the job instead of being truncated.
    """
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    )
    padded_ids = rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    length_error = raise_error(
        f"the pieces were packed for sequences of over {length} tokens"
    )
    # The collected list is bounded: a sequence has at most one piece per token.
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            when(col("n_tokens") <= length, padded_ids)
            .otherwise(length_error)
            .alias("ids"),
        )
    )


def find_optimal_splits(
    boundaries: list[int], costs: list[int], length: int, default_cost: int
) -> list[int]:
    """Return the split positions, from 0 to the last boundary, minimising padding plus split costs.

    `boundaries` must be ascending, and `costs` gives the cost of splitting at each. Any other split
    costs `default_cost`. A split's total cost is the capacity of all sequences up to it plus the
    accumulated split costs, which differs from padding plus costs only by the split's position.
    Each split therefore extends the cheapest one within `length` tokens, found at the front of a
    monotonic queue ordered by total cost.

    A non-boundary split is optimal at the end of a full sequence, so there is no need to evaluate
    every token: one candidate is added whenever the front of the queue leaves the sliding window.
    """
    # Each entry is (position, total cost, previous split).
    queue: deque[tuple] = deque([(0, 0, None)])
    for boundary, cost in zip(boundaries, costs):
        position = 0
        while position < boundary:
            previous = queue[0]
            position = previous[0] + length
            if position <= boundary:
                queue.popleft()
            else:
                position = boundary
            total_cost = (
                previous[1] + length + (cost if position == boundary else default_cost)
            )
            while queue and queue[-1][1] >= total_cost:
                queue.pop()
            queue.append((position, total_cost, previous))

    splits, split = [], queue[-1]
    while split:
        position, _, split = split
        splits.append(position)
    return splits[::-1]


def _iter_segments(batches: Batches, segment_bytes: int) -> Iterator[list[tuple]]:
    """Group rows into segments whose boundaries are independent of Spark's batching."""
    segment, size_bytes = [], 0
    for row in batches_to_rows(blocks(batches, "text")):
        segment.append(row)
        size_bytes += len(row[-1].encode()) + 1
        if size_bytes >= segment_bytes or len(segment) >= segment_bytes // 32:
            yield segment
            segment, size_bytes = [], 0
    if segment:
        yield segment


def _pack_partition(
    batches: Batches,
    tokenizer: str,
    end_id: int,
    length: int,
    penalties: SplitPenalties,
    segment_bytes: int,
) -> Batches:
    encoder = Encoder(tokenizer)
    ends_sentence = np.array(
        [bool(_SENTENCE_END.search(text)) for text in encoder.spellings()]
    )
    num_sequences = 0
    for segment in _iter_segments(batches, segment_bytes):
        range_ids, doc_ids, texts = zip(*segment)
        token_ids, doc_offsets = encoder.encode(pa.array(texts), end_id)
        sentence_ends = np.flatnonzero(ends_sentence.take(token_ids, mode="clip")) + 1
        boundaries = sorted_unique(np.concatenate([sentence_ends, doc_offsets[1:]]))
        costs = np.where(
            np.isin(boundaries, doc_offsets), 0, penalties.between_sentences
        )
        splits = np.array(
            find_optimal_splits(
                boundaries.tolist(), costs.tolist(), length, penalties.inside_sentence
            )
        )

        piece_offsets = sorted_unique(np.concatenate([splits, doc_offsets]))
        doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
        sequence_indices = np.searchsorted(splits, piece_offsets[:-1], side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "sequence_id": (range_ids[0] << 32) + num_sequences + sequence_indices,
                "offset": piece_offsets[:-1] - splits[sequence_indices],
                "ids": pack_token_ids(token_ids, piece_offsets),
            }
        )
        num_sequences += len(splits) - 1
