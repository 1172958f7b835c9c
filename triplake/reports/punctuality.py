"""Standard punctuality metrics. All use the delay and status as stored in Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_last

from triplake.functions.measures import (
    mean_delay,
    mean_delay_from_aggregates,
    on_time_pct,
    status_counts,
    additive_aggregates,
)
from triplake.functions.rules import DELAY_THRESHOLD, band_label, delay_band_number
from triplake.operators.frames import alias_columns
from triplake.operators.ranking import validate_limit, with_rank, top_n, top_n_per_group

MAX_LISTED_TRIPS, MAX_LISTED_STATIONS = 1000, 200
MAX_CHART_STATIONS = 12

_TRIP_SUMMARY_COLUMNS = (
    "trip_id",
    "train_number",
    "operator",
    "current_station_name",
    "delay_minutes",
    "delay_status",
)


def kpis(trips: DataFrame) -> DataFrame:
    """Return one row with trip counts by status, mean and maximum delay, and on-time percentage."""
    return trips.agg(
        count("*").alias("total_trips"),
        *status_counts(),
        *alias_columns(
            avg_delay_minutes=mean_delay(),
            max_delay_minutes=F.max("delay_minutes"),
            on_time_pct=on_time_pct(),
        ),
    )


def build_daily_summary(trips: DataFrame) -> DataFrame:
    """Compute trip counts by status and the mean delay, per date and operator."""
    return trips.groupBy("trip_date", "operator").agg(
        count("*").alias("trips"),
        *status_counts(),
        mean_delay().alias("avg_delay_minutes"),
    )


def delay_bands(trips: DataFrame) -> DataFrame:
    """Count trips per official delay band, omitting empty bands."""
    counts = trips.groupBy(delay_band_number().alias("band")).agg(
        count("*").alias("trips")
    )
    return counts.select(band_label("band").alias("bucket"), "trips").orderBy("bucket")


def late_trips(
    trips: DataFrame, min_delay: float = DELAY_THRESHOLD, limit: int = 50
) -> DataFrame:
    """Return the `limit` most delayed trips over `min_delay` minutes late, regardless of status."""
    validate_limit(limit, MAX_LISTED_TRIPS)
    delayed = trips.filter(col("delay_minutes") > min_delay)
    summaries = delayed.select(
        *_TRIP_SUMMARY_COLUMNS, "scheduled_arrival", "actual_arrival"
    )
    return top_n(summaries, limit, desc("delay_minutes"), "trip_id")


def worst_trips(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` trips with the largest non-null delays, with no minimum threshold."""
    validate_limit(limit, MAX_LISTED_TRIPS)
    summaries = trips.filter("delay_minutes IS NOT NULL").select(*_TRIP_SUMMARY_COLUMNS)
    return top_n(summaries, limit, desc("delay_minutes"), "trip_id")


def rank_worst_trips_per_station(trips: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top late trips by delay per station and date, with the total late trip count."""
    validate_limit(limit, MAX_LISTED_TRIPS)
    group_keys = ["current_station_id", "trip_date"]
    output_cols = ["trip_id", "train_number", "operator", "delay_minutes"]
    delayed = trips.filter(col("delay_minutes") > DELAY_THRESHOLD).select(
        *group_keys, *output_cols
    )
    order_by = desc("delay_minutes"), "trip_id"
    ranked = top_n_per_group(
        delayed, group_keys, limit, *order_by, group_size="late_trips"
    )
    return ranked.select(*group_keys, "rank_no", *output_cols, "late_trips")


def stations_by_delay(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Rank stations by the mean delay of the trips last reported there, highest first."""
    validate_limit(limit, MAX_LISTED_STATIONS)
    # min() on a string forces a sort aggregate, so pre-aggregate by name to sort fewer rows.
    name_variants = trips.groupBy("current_station_id", "current_station_name").agg(
        *additive_aggregates()
    )
    stations = name_variants.groupBy("current_station_id").agg(
        *alias_columns(
            station_name=F.min("current_station_name"),
            trips=F.sum("total"),
            avg_delay_minutes=mean_delay_from_aggregates(),
            delayed=F.sum("delayed"),
        )
    )
    return top_n(
        stations, limit, desc_nulls_last("avg_delay_minutes"), "current_station_id"
    )


def build_station_chart(trips: DataFrame) -> DataFrame:
    """Return chart labels and values for the stations with the highest mean delay."""
    return stations_by_delay(trips, MAX_CHART_STATIONS).selectExpr(
        "rank_no",
        "current_station_id",
        "coalesce(station_name, current_station_id) AS label",
        "coalesce(avg_delay_minutes, 0D) AS avg_delay_minutes",
    )


def operators_by_volume(trips: DataFrame) -> DataFrame:
    """Rank operators by trip count, highest first, with their mean delay and on-time percentage."""
    operators = trips.groupBy("operator").agg(
        *alias_columns(
            trips=count("*"), avg_delay_minutes=mean_delay(), on_time_pct=on_time_pct()
        )
    )
    return with_rank(operators, desc("trips"), asc_nulls_last("operator"))


def operators_by_delay(trips: DataFrame) -> DataFrame:
    """Rank non-null operators by mean delay, highest first."""
    operators = (
        trips.filter("operator IS NOT NULL")
        .groupBy("operator")
        .agg(*alias_columns(avg_delay=mean_delay(), trips=count("*")))
    )
    return with_rank(operators, desc_nulls_last("avg_delay"), "operator")
