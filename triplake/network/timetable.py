"""Infer each service's weekly pattern from its trips.

A cancelled train has no delay, so it is absent from punctuality metrics. It can still be detected
as a gap in the pattern.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lead, weekday

from triplake.functions.times import utc_date
from triplake.operators.frames import alias_columns

MIN_LISTED_DAYS = 3

_SERVICE_KEY = ("operator", "train_number")


def build_run_calendar(trips: DataFrame) -> DataFrame:
    """Return one row per service and date in its active range that falls on a regular weekday.

    Runs are dated by scheduled departure, and the active range spans a service's first to last run.
    A weekday is regular if the service is listed on at least `MIN_LISTED_DAYS` of its occurrences
    in that range, and on more than half of them. The `outcome` is `missing` if there is no trip,
    `not_departed` if no trip has an actual time, and `ran` otherwise.

    Trips are first aggregated to one row per service and date, so the number of dates bounds the
    size of all downstream groups.
    """
    daily_runs = (
        trips.filter("train_number IS NOT NULL AND scheduled_departure IS NOT NULL")
        .groupBy(*_SERVICE_KEY, utc_date("scheduled_departure").alias("listed_on"))
        .agg(
            *alias_columns(
                trips=count("*"),
                departed=expr(
                    "bool_or(nvl(actual_departure, actual_arrival) IS NOT NULL)"
                ),
            )
        )
    )
    service_window = Window.partitionBy(*_SERVICE_KEY)
    weekday_window = Window.partitionBy(*_SERVICE_KEY, weekday("listed_on"))
    regular_runs = (
        daily_runs.withColumns(
            {
                "first": F.min("listed_on").over(service_window),
                "last": F.max("listed_on").over(service_window),
            }
        )
        .withColumn("first", expr("date_add(first, datediff(listed_on, first) % 7)"))
        .withColumns(
            {
                "possible_days": expr("int(datediff(last, first) div 7 + 1)"),
                "listed_days": count("*").over(weekday_window).cast("int"),
                "before": lag("listed_on").over(weekday_window.orderBy("listed_on")),
                "after": lead("listed_on").over(weekday_window.orderBy("listed_on")),
            }
        )
        .filter(f"listed_days >= {MIN_LISTED_DAYS} AND 2 * listed_days > possible_days")
    )
    # Fill the gap after each listed date, and before the first listed date of each weekday.
    dates_expr = "sequence(if(before IS NULL, first, listed_on), nvl(after - 1, last), INTERVAL 7 DAYS)"
    return regular_runs.withColumn(
        "run_date", expr(f"explode({dates_expr})")
    ).selectExpr(
        *_SERVICE_KEY,
        "run_date",
        "possible_days",
        "listed_days",
        "if(run_date = listed_on, trips, 0) AS trips",
        """CASE WHEN run_date != listed_on THEN 'missing'
                WHEN departed THEN 'ran' ELSE 'not_departed' END AS outcome""",
    )
