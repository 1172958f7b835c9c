"""Compute exact percentiles from a histogram without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor

from triplake.operators.ordered import SlicedOrder


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    slice_width: float,
) -> DataFrame:
    """Add the cumulative count `place` and the per-key total `place_total` for `percentile`.

    The histogram must have one row per key and non-null `value_col`. Values less than
    `slice_width` apart may be sorted by the same task.
    """
    value_order = SlicedOrder(keys, [value_col], floor(col(value_col) / slice_width))
    return value_order.running(histogram, sums={"place": count_col})


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `with_cumulative_counts` rows to the value at rank `ceil(percent * n / 100)`."""
    return expr(f"min(if(100 * place >= {percent} * place_total, {value_col}, NULL))")
