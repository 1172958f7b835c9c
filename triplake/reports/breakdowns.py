"""Punctuality metrics broken down by additional dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, grouping_id, trunc

from triplake.functions import rules
from triplake.functions.measures import (
    count_by_status,
    mean_delay,
    mean_delay_from_aggregates,
    on_time_pct,
    percentage,
    sum_if,
    additive_aggregates,
)
from triplake.functions.times import utc_hour, utc_weekday
from triplake.operators.frames import alias_columns


def cube(trips: DataFrame) -> DataFrame:
    """Aggregate punctuality metrics by operator, station and week, with all subtotals.

    `grain` is a bitmask of the rolled-up dimensions: 4 for operator, 2 for station, 1 for week.
    """
    dimensions = ["operator", "current_station_id", "week_start"]
    # Pre-aggregate to the finest grain because the cube expands each input row into eight.
    pre_aggregated = (
        trips.withColumn("week_start", expr("date_sub(trip_date, weekday(trip_date))"))
        .groupBy(*dimensions)
        .agg(*additive_aggregates())
    )
    metrics = {
        "trips": F.sum("total"),
        "delayed_trips": F.sum("delayed"),
        "on_time_pct": percentage("sum(on_time)", "sum(total)"),
        "avg_delay_minutes": mean_delay_from_aggregates(),
    }
    return (
        pre_aggregated.cube(*dimensions)
        .agg(*alias_columns(grain=grouping_id().cast("int"), **metrics))
        .select("grain", *dimensions, *metrics)
    )


def summarize_by_departure_hour(trips: DataFrame) -> DataFrame:
    """Aggregate punctuality by UTC weekday and hour of the scheduled departure."""
    departure_col = "scheduled_departure"
    return trips.groupBy(
        *alias_columns(
            weekday_no=utc_weekday(departure_col), hour_no=utc_hour(departure_col)
        )
    ).agg(
        *alias_columns(
            trips=count("*"),
            delayed_trips=count_by_status(rules.DELAYED),
            on_time_pct=on_time_pct(),
            avg_delay_minutes=mean_delay(),
        )
    )


def summarize_by_threshold(trips: DataFrame, max_threshold: int = 60) -> DataFrame:
    """Compute operator punctuality at each whole-minute threshold from 0 to `max_threshold`."""
    # Count trips by the lowest threshold they meet first, so only that histogram is exploded.
    lowest_threshold_met = f"""CASE WHEN delay_minutes <= 0 THEN 0
                        WHEN delay_minutes > {max_threshold} THEN {max_threshold + 1}
                        ELSE ceil(delay_minutes) END"""
    on_time_count = "sum(if(met_from <= threshold_minutes, trips, 0))"
    return (
        trips.groupBy("operator", expr(lowest_threshold_met).alias("met_from"))
        .agg(count("*").alias("trips"))
        .withColumn("threshold_minutes", expr(f"explode(sequence(0, {max_threshold}))"))
        .groupBy("operator", "threshold_minutes")
        .agg(
            *alias_columns(
                delayed_trips=sum_if("met_from > threshold_minutes", "trips"),
                on_time_trips=expr(on_time_count),
                unknown_trips=sum_if("met_from IS NULL", "trips"),
                on_time_pct=percentage(on_time_count, "sum(trips)"),
            )
        )
    )


def compute_refund_exposure(trips: DataFrame) -> DataFrame:
    """Sum delayed passengers and passenger delay minutes per operator, month and delay band."""
    passenger_minutes = "passengers_count * CAST(delay_minutes AS DECIMAL(16, 2))"
    return (
        trips.filter(rules.is_delayed())
        .withColumn("band", rules.delay_band_number())
        .groupBy(
            "operator",
            *alias_columns(
                month_start=trunc("trip_date", "month"), bucket=rules.band_label("band")
            ),
        )
        .agg(
            *alias_columns(
                trips=count("*"),
                uncounted_trips=expr("count_if(passengers_count IS NULL)"),
                passengers=expr(
                    "nvl(sum(CAST(passengers_count AS DECIMAL(38, 0))), 0)"
                ),
                passenger_minutes=expr(
                    f"CAST(nvl(sum({passenger_minutes}), 0) AS DOUBLE)"
                ),
            )
        )
    )


def build_recovery_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip counts and mean delay change per operator, departure band and arrival band."""
    return (
        trips.withColumns(
            {
                "leaving": rules.departure_delay_seconds(),
                "arriving": rules.arrival_delay_seconds(),
            }
        )
        .groupBy(
            "operator",
            rules.delay_band_number("leaving / 60").alias("departure_band"),
            rules.delay_band_number("arriving / 60").alias("arrival_band"),
        )
        .agg(
            *alias_columns(
                trips=count("*"), avg_gain_seconds=expr("avg(arriving - leaving)")
            )
        )
    )
