"""Sample a corpus to match target token proportions across multiple dimensions.

Token counts are aggregated per cell, a combination of levels such as (source, language, topic).
Iterative proportional fitting (raking) rescales the cell weights to each dimension's targets in
turn until they converge. Each document is then sampled with its cell's weight as the probability.

Implemented entirely with Spark SQL expressions.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from triplake.llm.rows import unpack_row, pack_row
from triplake.llm.words import split_words
from triplake.operators.frames import alias_columns
from triplake.sources.scratch import IterativeCheckpointer

_SWEEPS_PER_JOB = 4
# Cap the weights, which would otherwise diverge for cells with too few tokens to meet the target.
_MAX_WEIGHT = 1e9
_DRAW_STEPS = 1 << 53


@dataclass(frozen=True)
class Margin:
    """A mixing dimension: each document's `level` and the target token share per level.

    `shares` need not be normalised, and unlisted levels get a share of 0. If omitted, shares are
    proportional to the available token counts raised to `exponent`: 1 preserves the existing
    distribution, and 0 makes it uniform.
    """

    level: Column | str
    shares: Mapping[Any, float] | None = None
    exponent: float = 1.0

    def wish(self, level: Column, available_tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(available_tokens, self.exponent)
        if min(self.shares.values(), default=0) < 0:
            raise ValueError("shares must not be negative")
        share_exprs = (
            when(level.eqNullSafe(name), float(share))
            for name, share in self.shares.items()
        )
        return coalesce(*share_exprs, lit(0.0))


def vocabulary_topic(
    text: Column | str, num_topics: int = 8, min_letters: int = 8
) -> Column:
    """Return a proxy topic label that tends to match for texts with the same long words.

    The label is the MinHash of the long words modulo `num_topics`, or null if there are none.
    """
    long_words = regexp_extract_all(
        text, lit(rf"(?<!\p{{L}})\p{{L}}{{{min_letters},}}"), 0
    )
    hashes = transform(long_words, lambda word: xxhash64(word))
    return pmod(array_min(hashes), lit(num_topics))


def rake(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
) -> DataFrame:
    """Add a sampling `probability` to each cell using iterative proportional fitting.

    `cells` has one row per `cell` (a struct with one field per margin) with its `tokens` count.

    The probabilities retain the fraction `token_share` of all tokens, in the proportions set by the
    margins. They are capped at 1, and a cell's shortfall is redistributed to other cells in the
    same levels. A level with too few tokens is retained in full, and a warning reports the
    deviation from the targets. Raking stops when a sweep over all margins changes no probability by
    more than `tolerance`. The cost depends only on the number of cells, not on the document count.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a margin, and a token share above 0 and at most 1"
        )
    checkpointer = IterativeCheckpointer(cells.sparkSession)
    cells = checkpointer.keep(cells.filter("tokens > 0"))
    state = cells.withColumn("weight", lit(float(token_share)))
    for idx, (name, margin) in enumerate(margins.items()):
        targets = _compute_token_targets(cells, name, margin, token_share).toDF(
            "level", f"target_{idx}"
        )
        state = state.join(targets, col("cell")[name].eqNullSafe(col("level"))).drop(
            "level"
        )

    probability = least("weight", lit(1.0))
    for sweep in range(1, max_sweeps + 1):
        state = state.withColumns({"before": probability, "miss": lit(0.0)})
        for idx, name in enumerate(margins):
            level_window = Window.partitionBy(col("cell")[name])
            expected_tokens = F.sum(col("tokens") * probability).over(level_window)
            factor = coalesce(try_divide(f"target_{idx}", expected_tokens), lit(1.0))
            state = state.withColumn("factor", factor).withColumns(
                {
                    "weight": expr(f"least(weight * factor, {_MAX_WEIGHT}D)"),
                    "miss": expr("greatest(miss, abs(factor - 1))"),
                }
            )
        if sweep % _SWEEPS_PER_JOB == 0 or sweep == max_sweeps:
            state, metrics = checkpointer.keep_and_measure(
                state,
                move=F.max(F.abs(probability - col("before"))),
                miss=F.max("miss"),
            )
            if (metrics["move"] or 0) <= tolerance:
                break
    if (metrics["miss"] or 0) > 100 * tolerance:
        logging.getLogger(__name__).warning(
            "a target is missed by a factor of %.3g; lower token_share",
            1 + metrics["miss"],
        )
    return state.select("cell", "tokens", probability.alias("probability"))


def draw(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float,
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document as a `row` struct with `cell`, `tokens`, `probability` and `selected`.

    `token_count` defaults to the word count; null and negative counts are treated as 0. Null is a
    valid level. Cells with no tokens have probability 0. Sampling uses a hash of the id, text and
    `seed`, so it is deterministic across task retries and duplicate rows are kept or dropped
    together. Only the per-cell totals are shuffled.
    """
    levels = {
        name: col(margin.level) if isinstance(margin.level, str) else margin.level
        for name, margin in margins.items()
    }
    token_count = size(split_words("text")) if token_count is None else token_count
    uniform_hash = (
        pmod(xxhash64("doc_id", "text", lit(seed)), lit(_DRAW_STEPS)) / _DRAW_STEPS
    )
    rows = docs.select(
        pack_row(),
        *alias_columns(cell=struct(*alias_columns(**levels)), luck=uniform_hash),
        greatest(token_count.cast("long"), lit(0)).alias("tokens"),
    )
    cells = rake(
        rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")), margins, token_share
    )
    return (
        rows.join(cells.drop("tokens"), "cell", "left")
        .withColumn("probability", coalesce("probability", lit(0.0)))
        .selectExpr(
            "row", "cell", "tokens", "probability", "luck < probability AS selected"
        )
    )


def selected_rows(sampling_df: DataFrame) -> DataFrame:
    """Return the documents selected by `draw`, unchanged."""
    return unpack_row(sampling_df.filter("selected"))


def _compute_token_targets(
    cells: DataFrame, name: str, margin: Margin, token_share: float
) -> DataFrame:
    """Return the target token count for each level of a margin."""
    levels = (
        cells.groupBy(col("cell")[name].alias("level"))
        .agg(F.sum("tokens").alias("available"))
        .withColumn("wish", margin.wish(col("level"), col("available")))
    )
    tokens_per_share = levels.select(
        try_divide(F.sum("available"), F.sum("wish"))
    ).scalar()
    target = col("wish") * tokens_per_share * token_share
    return levels.select("level", coalesce(target, lit(0.0)))
