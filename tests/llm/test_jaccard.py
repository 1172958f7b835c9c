import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus, plain
from triplake.llm.arrays import mix64
from triplake.llm.jaccard import drop_near_duplicates, similar_groups
from triplake.llm.parity import JaccardThreshold, folded_sketches


def make_edit_chains(rng, lengths, num_variants):
    """Generate chains of edited texts so that many pairs fall near any similarity threshold."""
    texts = []
    for length in lengths:
        variants = [corpus.prose(rng, length)]
        for _ in range(num_variants):
            variants.append(
                corpus.apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, length // 40 + 1)
                )
            )
        texts += [*variants, variants[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.4), (2, 1.0)]
)
def test_groups_match_brute_force(spark, size, threshold):
    lengths = (1, 2, 4, 7, 12, 18, 33, 34, 66, 130, 258, 515)
    rows = [
        *make_edit_chains(random.Random(size), lengths, 12),
        *corpus.edge_case_rows(),
    ]
    groups_df = similar_groups(corpus.documents(spark, rows), size, threshold)
    assert plain.collect_row_counts(groups_df) == plain.jaccard_groups(
        rows, size, threshold
    )


def test_groups_spanning_many_chunks_match_brute_force(spark):
    rows = make_edit_chains(random.Random(4), [70, 127], 150)
    groups_df = similar_groups(corpus.documents(spark, rows), 3, 0.9, chunk_texts=8)
    assert plain.collect_row_counts(groups_df) == plain.jaccard_groups(rows, 3, 0.9)


def test_every_link_is_counted_once(spark):
    rows = [
        *make_edit_chains(random.Random(6), [30, 66, 127], 50),
        *corpus.edge_case_rows(),
    ]
    groups_df = similar_groups(
        corpus.documents(spark, rows), chunk_texts=8, count_links=True
    )
    assert plain.collect_row_counts(groups_df) == plain.jaccard_groups(
        rows, 5, 0.8, count_links=True
    )


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[3:]))]
    groups_df = similar_groups(corpus.documents(spark, rows), 3, 0.9)
    assert sorted(plain.collect_row_counts(groups_df)) == [
        (1, 20, 1, 2),
        (2, 18, 1, 2),
        (3, 17, 3, 1),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(5)
    text_a, text_b, text_c = (corpus.prose(rng, 200) for _ in range(3))
    rows = [
        (7, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
        (5, None),
    ]
    docs = corpus.documents(spark, [*rows, (None, text_c), (6, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert plain.collect_row_counts(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [(3, text_a + " more"), (4, text_b), (None, text_c), (5, None), (6, None)], 1
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).isEmpty()


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 600), st.integers(0, 40), st.integers(0, 40), st.booleans())
def test_similar_sets_share_required_number_of_blocks(
    num_shared, num_left_only, num_right_only, skewed
):
    hashes = mix64(np.arange(num_shared + num_left_only + num_right_only) + 1)
    if skewed:
        hashes >>= 20
    left = np.sort(hashes[: num_shared + num_left_only])
    right = np.sort(hashes[num_left_only:])
    distance = np.bitwise_count(np.bitwise_xor(*folded_sketches([left, right]))).sum()
    assert distance <= num_left_only + num_right_only
    if 5 * num_shared >= 4 * len(hashes):
        assert any(
            len(np.intersect1d(a.blocks, b.blocks)) >= max(a.needed, b.needed)
            for a in JaccardThreshold(0.8).sketches(left)
            for b in JaccardThreshold(0.8).sketches(right)
        )
