"""Daily punctuality trends.

Trips are pre-aggregated to one row per key and date, so every window partition is bounded by the
number of dates, regardless of key skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_date, zeroifnull

from triplake.functions.measures import count_by_status, percentage
from triplake.functions.rules import DELAYED, ON_TIME
from triplake.operators.frames import alias_columns


def _days(key: str, start: int, end: int) -> WindowSpec:
    """Return a per-key range window from `start` to `end` days relative to the current row."""
    return (
        Window.partitionBy(key).orderBy(unix_date("trip_date")).rangeBetween(start, end)
    )


def compute_rolling_weekly_metrics(trips: DataFrame) -> DataFrame:
    """Compute each operator's daily, rolling 7-day and prior 7-day punctuality."""
    week_window = _days("operator", -6, 0)
    prior_week_window = _days("operator", -13, -7)
    return (
        trips.filter("trip_date IS NOT NULL")
        .groupBy("operator", "trip_date")
        .agg(*alias_columns(trips=count("*"), on_time=count_by_status(ON_TIME)))
        .withColumns(
            {
                "week_trips": F.sum("trips").over(week_window),
                "week_on_time": F.sum("on_time").over(week_window),
                "prior_trips": F.sum("trips").over(prior_week_window),
                "prior_on_time": F.sum("on_time").over(prior_week_window),
            }
        )
        .select(
            "operator",
            "trip_date",
            "trips",
            percentage("on_time", "trips").alias("on_time_pct"),
            "week_trips",
            percentage("week_on_time", "week_trips").alias("week_on_time_pct"),
            percentage("prior_on_time", "prior_trips").alias("prior_week_on_time_pct"),
        )
    )


def detect_station_anomalies(trips: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute a binomial z-score of daily delayed trips per station against a trailing baseline."""
    baseline_window = _days("current_station_id", -baseline_days, -1)
    deviation = "delayed_trips::DECIMAL(18) * baseline_trips - trips::DECIMAL(18) * baseline_delayed"
    variance = "trips::DOUBLE * baseline_delayed * (baseline_trips - baseline_delayed)"
    return (
        trips.filter("trip_date IS NOT NULL")
        .groupBy("current_station_id", "trip_date")
        .agg(*alias_columns(trips=count("*"), delayed_trips=count_by_status(DELAYED)))
        .withColumns(
            {
                "baseline_trips": zeroifnull(F.sum("trips").over(baseline_window)),
                "baseline_delayed": zeroifnull(
                    F.sum("delayed_trips").over(baseline_window)
                ),
            }
        )
        .withColumn("z_score", expr(f"try_divide({deviation}, sqrt({variance}))"))
    )


def find_delay_streaks(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a service was delayed."""
    service_keys = ["operator", "train_number"]
    row_number = F.row_number().over(
        Window.partitionBy(*service_keys).orderBy("trip_date")
    )
    return (
        trips.filter(col("delay_status") == DELAYED)
        .filter("train_number IS NOT NULL AND trip_date IS NOT NULL")
        .groupBy(*service_keys, "trip_date")
        .agg(*alias_columns(trips=count("*"), worst=F.max("delay_minutes")))
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("streak", unix_date("trip_date") - row_number)
        .groupBy(*service_keys, "streak")
        .agg(
            *alias_columns(
                first_date=F.min("trip_date"),
                last_date=F.max("trip_date"),
                streak_days=count("*").cast("int"),
                delayed_trips=F.sum("trips"),
                max_delay_minutes=F.max("worst"),
            )
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )
