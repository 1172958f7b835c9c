import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.llm import corpus, plain
from triplake.llm.mixing import Margin, draw, selected_rows, vocabulary_topic

SHARES = {"source": [0.5, 0.3, 0.2], "lang": [0.6, 0.4], "topic": [0.25, 0.25, 0.5]}
MARGINS = {
    name: Margin(name, dict(enumerate(shares))) for name, shares in SHARES.items()
}


@pytest.fixture
def docs(spark):
    """Create documents with skewed, correlated source, language and topic columns."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "1 + id % 19 AS size",
        "greatest(id % 5 - 2, 0) AS source",
        "int(id % 7 <= source + 1) AS lang",
        "least((id % 11 + 3 * lang) div 4, 2) AS topic",
    )


def sum_tokens_by(sampling_df, name, weight_expr):
    totals_df = (
        sampling_df.groupBy(f"cell.{name}")
        .agg(expr(f"sum(tokens * {weight_expr})"))
        .orderBy(name)
    )
    return np.array([total for _, total in totals_df.collect()])


def test_sampling_probabilities_match_reference_raking(docs):
    sampling_df = draw(docs, MARGINS, 0.2, col("size"))
    available = np.zeros((3, 2, 3))
    actual = np.zeros((3, 2, 3))
    for cell, probability, tokens in (
        sampling_df.groupBy("cell", "probability").sum("tokens").collect()
    ):
        available[tuple(cell)], actual[tuple(cell)] = tokens, tokens * probability
    expected = available.copy()
    for axis, shares in list(enumerate(SHARES.values())) * 200:
        view = np.moveaxis(expected, axis, -1)
        view *= 0.2 * available.sum() * np.array(shares) / view.sum(axis=(0, 1))
    assert actual == pytest.approx(expected, rel=1e-3)


def test_meets_marginal_targets_when_some_cells_are_exhausted(docs):
    sampling_df = draw(docs, MARGINS, 0.55, col("size"))
    total_tokens, max_probability = sampling_df.agg(
        F.sum("tokens"), F.max("probability")
    ).first()
    assert max_probability == 1
    for name, shares in SHARES.items():
        target_tokens = 0.55 * total_tokens * np.array(shares)
        assert sum_tokens_by(sampling_df, name, "probability") == pytest.approx(
            target_tokens, rel=2e-3
        )
        assert sum_tokens_by(sampling_df, name, "int(selected)") == pytest.approx(
            target_tokens, rel=0.04
        )


def test_fully_samples_undersized_level_and_excludes_unlisted_level(docs, caplog):
    sampling_df = draw(
        docs, {"source": Margin("source", {0: 1, 1: 1})}, 0.8, col("size")
    )
    probability_by_source = dict(
        plain.collect_row_counts(sampling_df, "cell.source", "probability").keys()
    )
    assert probability_by_source == pytest.approx({0: 2 / 3, 1: 1, 2: 0}, abs=1e-3)
    assert "missed" in caplog.text


def test_applies_temperature_scaling_to_shares(docs):
    sampling_df = draw(docs, {"source": Margin("source", exponent=0.5)}, 0.3, lit(1))
    tokens_by_source = sum_tokens_by(sampling_df, "source", "probability")
    assert tokens_by_source == pytest.approx(
        9000 * np.array([3**0.5, 1, 1]) / (3**0.5 + 2)
    )


def test_sampling_with_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        *((doc_id, corpus.prose(rng, 50)) for doc_id in range(90)),
        *corpus.edge_case_rows(),
    ]
    margins = {"lang": Margin("lang"), "topic": Margin(vocabulary_topic("text", 2))}
    input_dfs = [
        corpus.documents(spark, rows, num_partitions) for num_partitions in (1, 4)
    ]
    first_df, second_df = (selected_rows(draw(df, margins, 0.5)) for df in input_dfs)
    assert first_df.columns == input_dfs[0].columns
    sampled_rows = plain.collect_row_counts(first_df, "doc_id", "lang", "cell")
    assert sampled_rows == plain.collect_row_counts(second_df, "doc_id", "lang", "cell")
    assert 35 < len(sampled_rows) < 70
    assert {lang for _, lang, _ in sampled_rows} == {"en", "de", None}


def test_handles_empty_input(spark):
    assert draw(corpus.documents(spark, []), {"lang": Margin("lang")}, 0.5).isEmpty()
