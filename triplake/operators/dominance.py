"""Two-dimensional dominance counting without a pairwise join of points and probes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, expr

from triplake.operators.frames import alias_columns, union_by_name


def count_dominated(
    points: DataFrame, probes: DataFrame, cell: Sequence[str], probe_key: Sequence[str]
) -> DataFrame:
    """For each `probe_key`, count points that match one of its probes on the `cell` columns.

    Points and probes must have non-null `x` and `y` columns, and each point counts `weight` times.
    `reached` counts the points whose `x` is at most the probe's; `dominated` counts the subset
    whose `y` is also strictly less than the probe's.

    `reached` is a running count in `x` order. For `dominated`, rows are ranked by `x` within their
    cell. One rank is less than another if and only if it has a 0 at the highest differing bit. Each
    point is therefore assigned to a bucket for every 0 bit of its rank, and each probe for every 1
    bit, keyed by the bit position and the higher bits. A point then shares exactly one bucket with
    each higher-ranked probe, so running counts in `y` order per bucket sum to the result. This
    takes O(n log n) work rather than O(n^2).
    """
    combined = union_by_name(
        points.selectExpr("*", "true AS is_point"),
        probes.selectExpr("*", "false AS is_point", "0L AS weight"),
    )
    cell_window = Window.partitionBy(*cell)
    x_window = cell_window.orderBy("x", desc("is_point"))
    ranked = combined.withColumns(
        {
            "rank": dense_rank().over(x_window) - 1,
            "reached": F.sum("weight").over(x_window),
        }
    ).withColumn("last_probe", expr("max(if(is_point, 0, rank))").over(cell_window))

    bit_positions = "sequence(0, length(bin(last_probe)) - 1)"
    matching_bits = f"filter({bit_positions}, bit -> reached > 0 AND getbit(rank, bit) = if(is_point, 0, 1))"
    bucketed = (
        ranked.filter("rank <= last_probe")
        .selectExpr("*", f"posexplode_outer({matching_bits}) AS (copy_no, bit)")
        .withColumn("higher_bits", expr("shiftright(rank, bit + 1)"))
    )
    bucket_keys = [*cell, "bit", "higher_bits"]
    y_window = Window.partitionBy(*bucket_keys).orderBy("y", "is_point")
    return (
        # Repartition to avoid skew, or all buckets of a large cell stay in the task that ranked it.
        bucketed.repartition(*bucket_keys)
        .withColumn("dominated", F.sum("weight").over(y_window))
        .filter("NOT is_point")
        .groupBy(*probe_key)
        .agg(
            *alias_columns(
                reached=expr("sum(if(copy_no = 0, reached, 0))"),
                dominated=expr("sum(if(bit IS NULL, 0, dominated))"),
            )
        )
    )
