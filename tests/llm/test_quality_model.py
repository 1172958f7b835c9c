import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus, plain
from triplake.llm.factorisation import FactorisationMachine, SparseRow
from triplake.llm.quality_model import QualityModel, fit_quality_model, score_quality

LABEL_SCHEMA = "doc_id long, quality int"
ROW = SparseRow(np.array([0, 2, 3, 7]), np.array([1.0, -0.5, 2.0, 0.3]))


@pytest.fixture
def machine():
    return FactorisationMachine(np.random.default_rng(1).normal(0, 0.4, (8, 4)))


def test_linear_time_logit_matches_explicit_pairwise_sum(machine):
    linear_weights = machine.weights[:, 0]
    factors = machine.weights[:, 1:]
    interactions = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(zip(*ROW), 2)
    )
    assert machine.logit(ROW) == pytest.approx(
        linear_weights[ROW.features] @ ROW.values + interactions
    )


def test_gradient_matches_finite_differences(machine):
    features, gradients = machine.gradient([ROW], np.array([1]))
    base_loss = -np.log(machine.probability(ROW))
    for (row, column), gradient in np.ndenumerate(gradients):
        perturbed = FactorisationMachine(machine.weights.copy())
        perturbed.weights[features[row], column] += 1e-6
        assert (
            -np.log(perturbed.probability(ROW)) - base_loss
        ) / 1e-6 == pytest.approx(gradient, abs=1e-4)


def accuracy(scores_df, true_labels):
    return np.mean(
        [(row.score >= 0.5) == true_labels[row.doc_id] for row in scores_df.collect()]
    )


def test_classifies_held_out_junk_and_prose(spark):
    rng = random.Random(2)
    true_labels = [int(rng.random() < 0.8) for _ in range(500)]
    texts = [
        (corpus.junk, corpus.prose)[label](rng, rng.randint(20, 300))
        for label in true_labels
    ]
    docs = corpus.documents(spark, list(enumerate(texts)))
    labels_df = spark.createDataFrame(list(enumerate(true_labels))[:300], LABEL_SCHEMA)
    model = QualityModel.from_bytes(
        fit_quality_model(docs, labels_df, max_examples=200).to_bytes()
    )
    assert (
        accuracy(score_quality(docs.filter("doc_id >= 300"), model), true_labels)
        >= 0.98
    )


def test_learns_nonlinear_feature_interactions(spark):
    # XOR labels: symbols are good in code and bad in articles, and the reverse holds for prose.
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            rng.choice([" ", " | "]).join(corpus.words(rng, 40)),
            rng.choice(["code", None]),
        )
        for doc_id in range(600)
    ]
    true_labels = [int(("|" in text) == (kind == "code")) for _, text, kind in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    labels_df = spark.createDataFrame(list(enumerate(true_labels))[:400], LABEL_SCHEMA)
    metadata = [col("kind")]
    model = fit_quality_model(docs, labels_df, metadata)
    assert (
        accuracy(
            score_quality(docs.filter("doc_id >= 400"), model, metadata), true_labels
        )
        >= 0.95
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = corpus.documents(spark, corpus.edge_case_rows())
    labels = [
        (9001, 0),
        (9006, 1),
        (9009, 0),
        (9010, 1),
        (9010, 1),
        (9011, 1),
        (None, 0),
        (1, 1),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame([*labels, (9004, None)], LABEL_SCHEMA)
    )
    scores = plain.collect_row_counts(score_quality(docs, model))
    assert scores.total() == len(corpus.edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores.keys())
    assert score_by_id[9001] == score_by_id[9002] < 0.5 < score_by_id[9010]


def test_handles_empty_labels_and_documents(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_quality(empty_df, model).isEmpty()
    assert (
        score_quality(corpus.documents(spark, [(1, "Some text")]), model).first().score
        == 0.5
    )
