"""Aggregate expressions shared by the punctuality reports.

Means and percentages use fixed-point arithmetic in integer hundredths. A sum of doubles depends on
the partitioning, so a value exactly halfway between two hundredths could round either way.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from triplake.functions.rules import DELAYED, ON_TIME, UNKNOWN

STATUS_COLUMNS = {
    "delayed_trips": DELAYED,
    "on_time_trips": ON_TIME,
    "unknown_trips": UNKNOWN,
}
_DELAY_HUNDREDTHS = "CAST(rint(delay_minutes * 100) AS BIGINT)"


def mean_of_hundredths(total: str, count: str) -> Column:
    """Return the mean for a `total` given in hundredths, or null if `count` is 0.

    Rounds to two decimal places, with ties away from zero.
    """
    rounded = (
        f"(2 * ({total}) + if(({total}) < 0, -({count}), {count})) div (2 * ({count}))"
    )
    return expr(f"CASE WHEN ({count}) > 0 THEN ({rounded}) / 100 END")


def percentage(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, to two decimal places; null if `total` is 0."""
    return mean_of_hundredths(f"10000 * ({part})", total)


def mean_delay() -> Column:
    """Return the mean of a group's non-null delays, including early trains."""
    return mean_of_hundredths(f"sum({_DELAY_HUNDREDTHS})", "count(delay_minutes)")


def on_time_pct() -> Column:
    """Return a group's on-time percentage. The denominator includes trips with unknown status."""
    return percentage(f"count_if(delay_status = '{ON_TIME}')", "count(*)")


def count_by_status(status: str) -> Column:
    """Count the trips in a group with the given status."""
    return expr(f"count_if(delay_status = '{status}')")


def status_counts() -> list[Column]:
    """Return the `delayed_trips`, `on_time_trips` and `unknown_trips` aggregate columns."""
    return [
        count_by_status(status).alias(name) for name, status in STATUS_COLUMNS.items()
    ]


def additive_aggregates() -> list[Column]:
    """Return counts and sums that can be rolled up to a coarser grain."""
    return [
        F.count("*").alias("total"),
        count_by_status(DELAYED).alias("delayed"),
        count_by_status(ON_TIME).alias("on_time"),
        expr(f"sum({_DELAY_HUNDREDTHS}) AS hundredths"),
        F.count("delay_minutes").alias("known"),
    ]


def mean_delay_from_aggregates() -> Column:
    """Compute `mean_delay` from rows pre-aggregated with `additive_aggregates`."""
    return mean_of_hundredths("sum(hundredths)", "sum(known)")


def sum_if(condition: str, amount: str) -> Column:
    """Sum `amount` over the rows that match the condition; 0 if there are none."""
    return expr(f"coalesce(sum(CASE WHEN {condition} THEN {amount} END), 0)")
