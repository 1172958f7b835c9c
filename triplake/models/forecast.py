"""Forecast daily trip volume and punctuality for each operator.

The level comes from the operator's own history; weekly seasonality is estimated network-wide, where
it is far less noisy. Seasonality uses the median over days, so an outlier does not skew its weekday.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    percentile,
    sequence,
    unix_date,
    weekday,
)

from triplake.functions.measures import count_by_status
from triplake.functions.rules import ON_TIME
from triplake.operators.frames import alias_columns
from triplake.sources.scratch import ScratchFolder

# Pseudo-count of trips used to smooth an operator's on-time rate towards the network rate.
_PRIOR_TRIPS = 10
# A few weeks is a small sample for a weekday's punctuality, so its lift is damped.
_LIFT_DAMPING = 0.5
# The weight of the latest date. The weighted median requires integer weights.
_FULL_WEIGHT = 1_000_000


def forecast_daily_punctuality(
    trips: DataFrame, start_date: date, days: int = 7, half_life_days: float = 56
) -> DataFrame:
    """Return a daily forecast per non-null operator from `start_date`, using all earlier dates.

    For volume and seasonality, dates are weighted by exponential decay with `half_life_days`.
    """
    daily_df, network_stats = ScratchFolder(trips.sparkSession).keep_and_measure(
        trips.filter(isnotnull("operator") & (col("trip_date") < lit(start_date)))
        .groupBy("operator", "trip_date")
        .agg(*alias_columns(trips=count("*"), on_time=count_by_status(ON_TIME))),
        last_day=expr("nvl(max(unix_date(trip_date)), 0)"),
        share=expr("nvl(try_divide(sum(on_time), sum(trips)), 0)"),
    )
    age_days = network_stats["last_day"] - unix_date("trip_date")
    weight = greatest(
        ceil(_FULL_WEIGHT * F.pow(0.5, age_days / half_life_days)), lit(1)
    )
    weighted_trips = F.sum(weight * col("trips").cast("decimal(18, 0)")).cast("double")

    operator_stats = daily_df.groupBy("operator").agg(
        *alias_columns(
            traffic_share=weighted_trips / daily_df.agg(weighted_trips).scalar(),
            on_time_share=(F.sum("on_time") + _PRIOR_TRIPS * network_stats["share"])
            / (F.sum("trips") + _PRIOR_TRIPS),
        )
    )
    weekday_stats = (
        daily_df.groupBy("trip_date")
        .agg(
            *alias_columns(
                trips=F.sum("trips"), share=F.sum("on_time") / F.sum("trips")
            )
        )
        .groupBy(weekday("trip_date").alias("weekday"))
        .agg(
            *alias_columns(
                usual_trips=percentile("trips", 0.5, weight),
                lift=_LIFT_DAMPING
                * (percentile("share", 0.5, weight) - network_stats["share"]),
            )
        )
    )
    horizon = sequence(lit(start_date), lit(start_date + timedelta(days=days - 1)))
    return (
        operator_stats.withColumn("forecast_date", explode(horizon))
        .withColumn("weekday", weekday("forecast_date"))
        .join(weekday_stats, "weekday", "left")
        .selectExpr(
            "operator",
            "forecast_date",
            "traffic_share * nvl(usual_trips, 0) AS forecast_trips",
            "100 * least(greatest(on_time_share + nvl(lift, 0), 0), 1) AS forecast_on_time_pct",
        )
    )
