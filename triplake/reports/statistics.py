"""Percentiles of the delay, and a reproducible sample for audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit, percentile_approx, sha2

from triplake.operators.frames import alias_columns
from triplake.operators.quantiles import percentile, with_cumulative_counts
from triplake.operators.ranking import validate_limit, top_n_per_group

EXACT_PERCENTILES = (50, 90, 95, 99)
APPROX_PERCENTILES = (50, 90, 99)
MAX_SAMPLE_SIZE = 1000


def compute_exact_percentiles(trips: DataFrame) -> DataFrame:
    """The exact median and tail delays of each operator and of the whole network."""
    per_operator = ["operator", "delay_minutes"]
    overall = ["delay_minutes"]
    histogram = (
        trips.filter("delay_minutes IS NOT NULL")
        .groupingSets([per_operator, overall], *per_operator)
        .agg(
            expr("if(grouping(operator) = 0, 'operator', 'all') AS scope"),
            count("*").alias("trips"),
        )
    )
    keys = ["scope", "operator"]
    return (
        with_cumulative_counts(
            histogram, keys, "delay_minutes", "trips", slice_width=60
        )
        .groupBy(*keys)
        .agg(
            F.sum("trips").alias("trips"),
            *(percentile("delay_minutes", p).alias(f"p{p}") for p in EXACT_PERCENTILES),
        )
    )


def compute_approx_percentiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and tail delays per station and (null id) overall, within `1 / accuracy` in rank."""
    fractions = [p / 100 for p in APPROX_PERCENTILES]
    estimates = percentile_approx("delay_minutes", fractions, accuracy)
    return (
        trips.filter("delay_minutes IS NOT NULL")
        .rollup("current_station_id")
        .agg(*alias_columns(trips=count("*"), estimates=estimates))
        .selectExpr(
            "current_station_id",
            "trips",
            *(f"estimates[{i}] AS p{p}" for i, p in enumerate(APPROX_PERCENTILES)),
        )
    )


def stratified_sample(
    trips: DataFrame, size: int = 20, salt: str = "audit-1:"
) -> DataFrame:
    """Up to `size` trips of each operator and status, weighted to stand for all of them.

    The trips with the smallest SHA-256 of `salt` followed by the id are drawn, so anyone can
    repeat the draw with any tool.
    """
    validate_limit(size, MAX_SAMPLE_SIZE)
    shown = ["trip_id", "operator", "delay_status", "delay_minutes"]
    tickets = trips.select(
        *shown, sha2(concat(lit(salt), "trip_id"), 256).alias("ticket")
    )
    strata = ["operator", "delay_status"]
    drawn = top_n_per_group(tickets, strata, size, "ticket", group_size="stratum_trips")
    weight = f"stratum_trips / least(stratum_trips, {size}) AS weight"
    return drawn.selectExpr(*shown, "stratum_trips", weight)
