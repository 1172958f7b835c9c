"""Delay propagation between trains and across multi-leg journeys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull

from triplake.functions.rules import DELAYED
from triplake.functions.times import MICROS_PER_SECOND, MINUTE, period_index, utc_date
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.graph import earliest_arrivals, find_roots
from triplake.operators.joins import join_groups
from triplake.sources.scratch import ScratchFolder


def infer_delay_causes(trips: DataFrame, wait_minutes: int = 15) -> DataFrame:
    """Match each delayed trip to the delayed trip it most likely waited for, or null.

    The match is the same operator's latest delayed arrival at the trip's origin within
    `wait_minutes` before departure. Arrivals and departures are unioned and bucketed into periods
    of that length. Each arrival is replicated into the next period, so periods can be processed
    independently.
    """
    wait_seconds = wait_minutes * MINUTE
    join_keys = ["operator", "station", "moment"]
    delayed_trips = trips.filter(
        f"delay_status = '{DELAYED}' AND actual_arrival > actual_departure"
    )
    arrivals = (
        delayed_trips.selectExpr(
            "trip_id",
            "operator",
            "destination_station_id AS station",
            "actual_arrival AS moment",
        )
        .dropna(subset=["operator", "station"])
        .groupBy(*join_keys)
        .agg(expr("struct(moment, min(trip_id) AS trip_id) AS arrival"))
        .withColumn("shift", expr("explode(array(0, 1))"))
    )
    departures = delayed_trips.selectExpr(
        "trip_id",
        "operator",
        "origin_station_id AS station",
        "actual_departure AS moment",
    )
    period = period_index("moment", wait_seconds) + zeroifnull("shift")
    running_window = Window.partitionBy("operator", "station", period).orderBy("moment")
    is_recent_arrival = f"unix_micros(moment) - unix_micros(last.moment) <= {wait_seconds * MICROS_PER_SECOND}"
    causes = (
        union_by_name(arrivals, departures.select(*join_keys).distinct())
        .withColumn("last", F.max("arrival").over(running_window))
        .filter("arrival IS NULL")
        .selectExpr(
            *join_keys, f"if({is_recent_arrival}, last.trip_id, NULL) AS cause_trip_id"
        )
    )
    return join_groups(departures, causes, join_keys).select("trip_id", "cause_trip_id")


def trace_knock_on_chains(trips: DataFrame, wait_minutes: int = 15) -> DataFrame:
    """Return each delayed trip's direct cause, root cause and depth in the delay chain."""
    causes = ScratchFolder(trips.sparkSession).keep(
        infer_delay_causes(trips, wait_minutes)
    )
    roots = find_roots(causes.toDF("node", "parent").filter("parent IS NOT NULL"))
    return causes.join(
        roots.withColumnRenamed("node", "trip_id"), "trip_id", "left"
    ).selectExpr(
        "trip_id",
        "cause_trip_id",
        "nvl(root, trip_id) AS root_trip_id",
        "nvl(depth, 0) AS depth",
    )


def find_journeys_from_hub(trips: DataFrame) -> DataFrame:
    """Find the earliest planned and actual arrivals from the busiest origin per day and station."""
    valid_trips = trips.dropna(
        subset=["origin_station_id", "destination_station_id"]
    ).filter(
        "scheduled_arrival > scheduled_departure AND actual_arrival > actual_departure"
    )
    origin_counts = valid_trips.groupBy("origin_station_id").count()
    busiest_origin = origin_counts.orderBy(desc("count"), "origin_station_id").first()
    hub_id = busiest_origin.origin_station_id if busiest_origin else ""

    unpivot_expr = """stack(2, true, scheduled_departure, scheduled_arrival,
                        false, actual_departure, actual_arrival) AS (planned, departure, arrival)"""
    legs = (
        valid_trips.withColumn("travel_date", utc_date("scheduled_departure"))
        .selectExpr(
            "travel_date",
            "origin_station_id AS origin",
            "destination_station_id AS destination",
            unpivot_expr,
        )
        .groupBy("travel_date", "planned", "origin", "destination", "departure")
        .agg(F.min("arrival").alias("arrival"))
    )
    return (
        earliest_arrivals(
            ScratchFolder(trips.sparkSession).keep(legs),
            hub_id,
            ["travel_date", "planned"],
        )
        .groupBy("travel_date", col("node").alias("station_id"))
        .agg(
            *alias_columns(
                planned_arrival=expr("min(if(planned, arrival, NULL))"),
                achieved_arrival=expr("min(if(planned, NULL, arrival))"),
            )
        )
    )
