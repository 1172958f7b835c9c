"""Ranking and top-N helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from triplake.operators.joins import join_groups


def validate_limit(limit: int, max_limit: int) -> None:
    """Raise `ValueError` unless `limit` is between 1 and `max_limit`, inclusive."""
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, not {limit}")


def with_rank(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based `rank_no` column to an already aggregated or limited DataFrame."""
    return summary.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top `limit` rows, ranked. Each task keeps a local top N, avoiding a full sort."""
    return with_rank(df.orderBy(*order_by).limit(limit), *order_by)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    *order_by: Column | str,
    group_size: str,
) -> DataFrame:
    """Return the top `limit` rows per group, with `rank_no` and the group's row count.

    Filtering directly on the rank lets Spark limit each group before the shuffle. A count over the
    same window would prevent that, so group sizes are aggregated separately.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)
    return join_groups(
        top_df, df.groupBy(*keys).agg(count("*").alias(group_size)), keys
    )
