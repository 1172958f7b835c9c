from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from triplake.llm.embedding_dedup import near_duplicate_vectors
from triplake.llm.forest import Forest
from triplake.llm.sign_sketch import (
    hamming_threshold,
    hamming_distances,
    compute_sign_sketches,
)


def table(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "'extra' AS node", "'extra' AS digest", "'extra' AS kept")


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def similarity_adjacency_matrix(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    # Shift the mean because real embeddings are not zero-centred.
    base = unit(rng.standard_normal((1500, 32)) + 0.5)
    above = make_vectors_at_cosine(rng, base[:700], 0.951)
    below = make_vectors_at_cosine(rng, base[700:], 0.949)
    vectors = np.vstack([base, above, below])
    result_df = near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist()))), leaf_size=64
    )
    link_counts = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    expected = similarity_adjacency_matrix(vectors).sum(axis=1)
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.98 * expected.sum()


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((200, 24)))
    chain = [base[3:4]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    tight_cluster, loose_cluster = (
        make_vectors_at_cosine(rng, base[[row] * 120], cosine)
        for row, cosine in ((0, 0.995), (1, 0.976))
    )
    duplicates = np.vstack([tight_cluster[:9], 3 * base[[2] * 90]])
    vectors = rng.permutation(
        np.vstack([base, tight_cluster, loose_cluster, duplicates, *chain])
    )
    result_df = near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist()))), leaf_size=16, recall=1.01
    )
    adjacency = similarity_adjacency_matrix(vectors)
    groups = plain.connected_components(len(vectors), np.argwhere(adjacency))
    assert plain.collect_row_counts(result_df) == Counter(
        (row, adjacency[row].sum(), min(group), row == min(group))
        for row, group in enumerate(groups)
    )


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), *enumerate(invalid)]
    assert plain.collect_row_counts(
        near_duplicate_vectors(table(spark, rows))
    ) == Counter(
        [(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (None, 3, 20, False)]
        + [(vec_id, 0, vec_id, True) for vec_id in (22, 23, *range(len(invalid)))]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [])).isEmpty()


def test_forest_maintains_recall_at_billion_vector_depth():
    rng = np.random.default_rng(3)
    sample, held_out = (unit(rng.standard_normal((size, 64))) for size in (2000, 500))
    forest = Forest.fit(sample, depth=22, threshold=0.95, recall=0.99)
    pairs = zip(
        forest.leaves(held_out),
        forest.leaves(make_vectors_at_cosine(rng, held_out, 0.95)),
    )
    assert np.mean([len(np.intersect1d(*pair)) > 0 for pair in pairs]) >= 0.97


@pytest.mark.parametrize("length", [32, 768])
def test_sketch_filter_accepts_pairs_at_threshold_with_few_false_positives(length):
    rng = np.random.default_rng(4)
    base = unit(rng.standard_normal((1000, length)))
    sketches = compute_sign_sketches(
        np.vstack([base, make_vectors_at_cosine(rng, base, 0.95)])
    )
    is_candidate = hamming_distances(sketches.tobytes()) <= hamming_threshold(0.95)
    assert is_candidate.diagonal(len(base)).all()
    assert np.triu(is_candidate[: len(base), : len(base)], 1).mean() < 1e-3
