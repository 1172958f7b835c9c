"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Each rule is a statistic with a nominal limit, and a text's severity is the largest ratio of a
statistic to its limit. Labelled documents are used to calibrate one severity cutoff per stratum,
which scales all limits together. Calibration follows Angelopoulos et al., "Learn then Test" (2021):
a cutoff is certified only if an exact binomial test shows that it rejects few enough good texts.

All logic is implemented as Spark SQL expressions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from triplake.llm.labels import get_consistent_labels
from triplake.llm.rows import ROW_KEY, row_key_columns, unpack_row, pack_row
from triplake.llm.words import WHITESPACE, split_words
from triplake.operators.frames import alias_columns
from triplake.sources.scratch import ScratchFolder


class QualityRule(NamedTuple):
    statistic: str
    nominal_limit: float


RULES = {
    "symbols": QualityRule("try_divide(n_symbols, word_chars)", 0.03),
    "capitals": QualityRule("try_divide(n_capitals, word_chars)", 0.25),
    "duplicate_lines": QualityRule("try_divide(n_dup_lines, n_lines)", 0.4),
    "repeated_words": QualityRule("try_divide(n_repeat_words, n_words)", 0.5),
    "long_words": QualityRule("try_divide(word_chars, n_words)", 10.0),
    "short_words": QualityRule("try_divide(n_words, word_chars)", 0.4),
}
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Candidate cutoffs range from 0.25 to 8 times the nominal limits.
CANDIDATE_CUTOFFS = [2 ** (step / 8) for step in range(-16, 25)]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_MASK = 0xFFFFFFFF


def compute_quality_metrics(
    docs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Compute per-row counts, `base_failed`, `severity` and `worst_rule`.

    Null text is treated as empty.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _bind_once(col("words"), _count_repeated_words),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
    }
    ratios = [
        expr(
            f"struct(nvl(double({statistic}), 0) / {limit}D AS ratio, '{name}' AS rule)"
        )
        for name, (statistic, limit) in rules.items()
    ]
    key_columns = ["doc_id", *ROW_KEY, "stratum"]
    return (
        docs.select(
            "doc_id",
            *row_key_columns(),
            struct(*(strata or [lit("all")])).alias("stratum"),
            coalesce("text", lit("")).alias("text"),
        )
        .withColumns({"words": split_words("text"), "lines": lines})
        .select(
            *key_columns,
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumns(
            {
                "base_failed": expr(BASE_FAILURE_CONDITION),
                "worst": array_max(array(*ratios)),
            }
        )
        .selectExpr(
            *key_columns,
            *counts,
            "base_failed",
            "worst.ratio AS severity",
            "worst.rule AS worst_rule",
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_rejection: float = 0.05,
    max_error: float = 0.05,
) -> DataFrame:
    """Return the `cutoff` and test statistics for each `stratum` whose labels can certify one.

    `labels` has `doc_id` and `quality`: 1 for good, 0 for bad. Null and conflicting labels are
    ignored, and duplicate texts count once. If the labelled texts are a random sample of their
    stratum then, with probability at least `1 - max_error`, no stratum's cutoff rejects more than
    the fraction `max_rejection` of its good texts that pass the base rules.

    A Bonferroni correction splits `max_error` across strata. Within a stratum, p-values never
    increase with the cutoff, so the tests form a fixed sequence and need no further correction.
    The certified cutoff with the fewest misclassified texts is selected, with ties broken by the
    highest (most lenient) cutoff.
    """
    if not (0 < max_rejection < 1 and 0 < max_error < 0.5):
        raise ValueError(
            "max_rejection must lie between 0 and 1, max_error between 0 and 0.5"
        )
    failed_cutoffs = size(
        F.filter(lit(CANDIDATE_CUTOFFS), lambda cutoff: col("severity") > cutoff)
    )
    histogram = ScratchFolder(metrics.sparkSession).keep(
        metrics.filter("NOT base_failed")
        .join(get_consistent_labels(labels), "doc_id")
        .select(
            "stratum", "text_hash", "quality", failed_cutoffs.alias("failed_cutoffs")
        )
        .distinct()
        .groupBy("stratum", "quality", "failed_cutoffs")
        .agg(F.count("*").alias("texts"))
    )
    n_strata = histogram.select(count_distinct("stratum")).scalar()
    rank_window = Window.partitionBy("stratum").orderBy(
        col("good_rejected") + col("bad_kept"), desc("cutoff")
    )
    return (
        histogram.select(
            "*", posexplode(lit(CANDIDATE_CUTOFFS)).alias("place", "cutoff")
        )
        .groupBy("stratum", "cutoff")
        .agg(
            *alias_columns(
                good=expr("sum(texts * quality)"),
                good_rejected=expr(
                    "sum(if(place < failed_cutoffs, texts * quality, 0))"
                ),
                bad_kept=expr(
                    "sum(if(place < failed_cutoffs, 0, texts * (1 - quality)))"
                ),
            )
        )
        # At or above the binomial mean the p-value is at least 0.5, so skip those cutoffs.
        .filter(col("good_rejected") < col("good") * max_rejection)
        .withColumn(
            "p_value", binomial_cdf(col("good_rejected"), col("good"), max_rejection)
        )
        .filter(col("p_value") * n_strata <= max_error)
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `cutoff` and `kept`. Strata without a certified cutoff use only the base rules."""
    return metrics.join(
        cutoffs.select("stratum", "cutoff"), "stratum", "left"
    ).withColumn("kept", expr("NOT base_failed AND nvl(severity <= cutoff, true)"))


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    **risk_limits: float,
) -> DataFrame:
    """Compute metrics, calibrate cutoffs and return one verdict per row of `docs`.

    Each text is read once. Null is treated as an ordinary value in stratum columns, and duplicate
    rows get the same verdict.
    """
    scratch = ScratchFolder(docs.sparkSession)
    metrics = scratch.keep(compute_quality_metrics(docs, strata))
    return apply_cutoffs(
        metrics, scratch.keep(calibrate_cutoffs(metrics, labels, **risk_limits))
    )


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the rows of `docs` rejected in `verdicts`, leaving the others unchanged."""
    rows = docs.select(*row_key_columns(), pack_row())
    return unpack_row(
        rows.join(
            verdicts.filter("NOT kept").select(ROW_KEY).distinct(), ROW_KEY, "anti"
        )
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, P(X <= successes), by summing terms in log space."""
    log_odds = math.log(probability / (1 - probability))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + log((trials - count + 1) / count) + log_odds
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    counts = array_remove(sequence(lit(0), successes), 0)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return exp(aggregate(counts, initial, add_term)["total"])


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), func)[0]


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with duplicate keys. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _bind_once(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram's hash and position are packed into one integer. Sorting these rules out most
    n-grams cheaply, and the remaining candidates are then compared by their words.
    """

    def encode_ngram(pos: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(words, pos + offset) for offset in range(_NGRAM_SIZE))
        )
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(pos)

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(_POSITION_MASK).cast("int")
        ngram = array_join(F.slice(words, pos + 1, _NGRAM_SIZE), " ")
        return struct(ngram.alias("window"), pos.alias("place"))

    codes = transform(sequence(lit(0), size(words) - _NGRAM_SIZE), encode_ngram)
    candidates = _filter_repeated_keys(codes, lambda code: shiftright(code, 32))
    repeats = _filter_repeated_keys(
        transform(candidates, decode_ngram), lambda candidate: candidate["window"]
    )
    covered = transform(
        repeats["place"], lambda pos: sequence(pos, pos + _NGRAM_SIZE - 1)
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > _NGRAM_SIZE, count).otherwise(0)
