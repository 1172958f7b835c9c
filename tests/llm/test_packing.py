import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm import corpus
from triplake.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    pack,
    padded_sequences,
)


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(st.integers(1, 90), st.sampled_from([0, 2]), min_size=1),
    st.integers(1, 16),
    st.integers(2, 12),
)
def test_split_cost_is_optimal_over_all_token_positions(
    penalties, length, default_penalty
):
    def sequence_cost(start, stop):
        return length - (stop - start) + penalties.get(stop, default_penalty)

    min_costs = [0]
    for stop in range(1, max(penalties) + 1):
        starts = range(max(stop - length, 0), stop)
        min_costs.append(
            min(min_costs[start] + sequence_cost(start, stop) for start in starts)
        )
    splits = find_optimal_splits(
        sorted(penalties),
        [penalties[pos] for pos in sorted(penalties)],
        length,
        default_penalty,
    )
    assert (splits[0], splits[-1]) == (0, max(penalties))
    assert all(0 < stop - start <= length for start, stop in pairwise(splits))
    assert sum(sequence_cost(*window) for window in pairwise(splits)) == min_costs[-1]


def test_packed_sequences_reconstruct_documents_in_order(spark, tokenizer, encode):
    rng = random.Random(1)
    rows = [(doc_id, corpus.prose(rng, rng.randrange(400))) for doc_id in range(300)]
    rows += corpus.edge_case_rows()
    first_run, second_run = (
        pack(docs, tokenizer, 0, range_bytes=250_000, segment_bytes=150_000)
        .orderBy("sequence_id", "offset")
        .collect()
        for docs in (
            corpus.documents(spark, rows),
            corpus.documents(spark, rows[::-1], 5),
        )
    )
    assert first_run == second_run

    sequence_lengths, docs = Counter(), []
    for chunk in first_run:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        if chunk.start == 0:
            docs.append([chunk.doc_id, chunk.doc_tokens])
        assert (chunk.doc_id, chunk.start) == (docs[-1][0], len(docs[-1]) - 2)
        docs[-1] += np.frombuffer(chunk.ids, "<u4", chunk.length).tolist()
    assert Counter(map(tuple, docs)) == Counter(
        (doc_id, len(encode(text)) + 1, *encode(text), 0) for doc_id, text in rows
    )
    sort_keys = [(doc[0] is not None, doc[0] or 0) for doc in docs]
    assert sort_keys == sorted(sort_keys)
    assert max(sequence_lengths.values()) <= 1024
    assert sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_high_penalty_moves_split_to_sentence_boundary(spark, tokenizer):
    docs = corpus.documents(spark, [(1, "One two three four. Five six seven eight.")])
    chunks_df = pack(
        docs, tokenizer, 0, length=8, penalties=SplitPenalties(1, 20)
    ).orderBy("start")
    assert [chunk.length for chunk in chunks_df.collect()] == [5, 6]


def test_padded_sequences_preserve_tokens_and_document_boundaries(
    spark, tokenizer, encode
):
    rows = list(enumerate([corpus.prose(random.Random(2), 60), None, "One. Two.", ""]))
    chunks_df = pack(corpus.documents(spark, rows), tokenizer, 0, length=32)
    actual = []
    for row in (
        padded_sequences(chunks_df, pad_id=70_000, length=32)
        .orderBy("sequence_id")
        .collect()
    ):
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert token_ids[row.n_tokens :] == [70_000] * (32 - row.n_tokens)
        actual += zip(
            np.repeat(row.doc_ids, np.diff([*row.offsets, row.n_tokens])), token_ids
        )
    assert actual == [
        (doc_id, token) for doc_id, text in rows for token in (*encode(text), 0)
    ]
    with pytest.raises(PySparkException, match="over 16 tokens"):
        padded_sequences(chunks_df, pad_id=0, length=16).collect()


def test_handles_empty_input(spark, tokenizer):
    chunks_df = pack(corpus.documents(spark, []), tokenizer, 0)
    assert chunks_df.isEmpty()
    assert padded_sequences(chunks_df, pad_id=0).isEmpty()
