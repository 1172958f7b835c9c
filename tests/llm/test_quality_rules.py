import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm import corpus, plain
from triplake.llm import quality_rules

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "<é>", "🙂", " ", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    unique_words = " ".join(f"w{i}" for i in range(25))
    texts += [
        "a a a",
        "a a a a",
        unique_words + " x" * 25,
        unique_words + " x" * 26,
        corpus.prose(rng, 49),
    ]
    rows = [*enumerate(texts), *corpus.edge_case_rows()]
    quality_df = quality_rules.assess_quality(
        corpus.documents(spark, rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert plain.collect_row_counts(quality_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *plain.text_counts(text)) for doc_id, text in rows
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


@pytest.mark.parametrize("probability", [Fraction(1, 20), Fraction(3, 10)])
def test_binomial_cdf_matches_exact_value(spark, probability):
    cases_df = spark.createDataFrame(
        [(0, 1), (0, 59), (3, 200), (700, 15_000)], "k long, n long"
    )
    cdf_col = quality_rules.binomial_cdf(col("k"), col("n"), float(probability))
    numerator, denominator = probability.as_integer_ratio()
    for k, n, actual in cases_df.select("k", "n", cdf_col).collect():
        num_outcomes = sum(
            math.comb(n, i) * numerator**i * (denominator - numerator) ** (n - i)
            for i in range(k + 1)
        )
        assert actual == pytest.approx(num_outcomes / denominator**n, rel=1e-9)


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    # Good texts have severities uniform on [0, 2), so their true rejection rate is 1 - cutoff / 2.
    # Bad texts are numerous and overlap that range, driving each cutoff to its lowest allowed value.
    labelled_df = spark.range(90_000).selectExpr(
        "id AS doc_id",
        "id AS text_hash",
        "struct(id % 100) AS stratum",
        "false AS base_failed",
        "int(id < 30000) AS quality",
        "pmod(xxhash64(id), 1000) / if(id < 30000, 500, 1000) + int(id >= 30000) AS severity",
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        labelled_df.drop("quality"), labelled_df, max_rejection=0.2
    ).collect()
    assert len(cutoffs) == 100
    assert all(0 < 1 - row.cutoff / 2 <= 0.2 for row in cutoffs)
    assert all(row.p_value <= 0.05 / 100 for row in cutoffs)


def test_drops_junk_only_in_strata_with_enough_labels(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, (corpus.junk if doc_id % 5 == 0 else corpus.prose)(rng, 80), lang)
        for doc_id, lang in enumerate(["en"] * 300 + [None] * 300 + ["rare"] * 40)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(0, 640, 2)]
    labels += [*labels, (1, None), (3, 0), (3, 1), (None, 1), (5000, 1)]
    quality_df = quality_rules.assess_quality(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    accepted_df = quality_rules.drop_rejected(docs, quality_df)
    assert set(plain.collect_row_counts(accepted_df)) == {
        row for row in rows if row[0] % 5 or row[2] == "rare"
    }


def test_handles_empty_input(spark):
    docs = corpus.documents(spark, [])
    labels_df = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    assert quality_rules.drop_rejected(
        docs, quality_rules.assess_quality(docs, labels_df)
    ).isEmpty()
