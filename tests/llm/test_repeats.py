import random
from collections import Counter

import pytest

from tests.llm import corpus, plain
from triplake.llm.repeats import remove_repeats


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeats(corpus.documents(spark, rows), window, **options).collect()
    expected_words = plain.remove_repeated_windows([text for _, text in rows], window)
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(plain.split(row.text)))
        for row in result
    ) == Counter(
        (
            doc_id,
            len(plain.split(text)),
            len(plain.split(text)) - len(words),
            tuple(words),
        )
        for (doc_id, text), words in zip(rows, expected_words)
    )


@pytest.mark.parametrize("bucket_limit", [1, 4, 1024])
def test_removes_repeated_passages_regardless_of_hot_bucket_count(spark, bucket_limit):
    rng = random.Random(2)
    passages = [corpus.prose(rng, count) for count in (12, 34, 35, 36, 60, 400)]
    texts = [
        f"{corpus.prose(rng, rng.randrange(50))}\t {rng.choice(passages)}\n{corpus.prose(rng, 20)}"
        for _ in range(60)
    ]
    texts += [
        corpus.apply_random_edits(rng, texts[0], 2),
        " ".join([corpus.prose(rng, 40)] * 2),
    ]
    rows = [*enumerate(texts), *corpus.edge_case_rows()]
    assert_matches_brute_force(spark, rows, 35, bucket_limit=bucket_limit)


@pytest.mark.parametrize(
    ("window", "minimiser_words"), [(1, 1), (12, 2), (14, 5), (13, 20)]
)
def test_handles_tied_minimisers_and_overlapping_windows(
    spark, window, minimiser_words
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(50)]
    rows = list(
        enumerate([*texts, "c " * window, "d " * (window + 1), "e f " * window])
    )
    assert_matches_brute_force(
        spark, rows, window, minimiser_words=minimiser_words, bucket_limit=50
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "Keep  this\nx y z\nand\tthat x y z too "),
        (2, " as  it is\n"),
        (3, None),
    ]
    docs = corpus.documents(spark, rows)
    result = remove_repeats(docs, window=3)
    assert result.columns == docs.columns
    assert plain.collect_row_counts(
        result, "doc_id", "text", "n_removed", "row"
    ) == Counter(
        [
            (1, "Keep  this\nand\tthat too", 6, "extra"),
            (2, " as  it is\n", 0, "extra"),
            (3, None, 0, "extra"),
        ]
    )


def test_handles_empty_corpus(spark):
    assert remove_repeats(corpus.documents(spark, [])).isEmpty()
