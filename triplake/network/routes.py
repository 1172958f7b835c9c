"""Delay metrics by route and by segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull

from triplake.functions.geo import distance_km
from triplake.functions.measures import mean_delay, on_time_pct
from triplake.functions.rules import delay_seconds
from triplake.operators.events import (
    TRIP_TIMELINE,
    coherent_events,
    deduplicate_by_timestamp,
)
from triplake.operators.frames import alias_columns


def with_station(
    rows: DataFrame, stations: DataFrame, id_column: str, name: str
) -> DataFrame:
    """Left join the station record on `id_column` as the struct `name`, null if unmatched."""
    station_lookup = stations.selectExpr(
        f"station_id AS {id_column}", f"struct(*) AS {name}"
    )
    return rows.join(station_lookup, id_column, "left")


def summarize_by_route(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate punctuality by origin and destination, adding station names and distance."""
    route_keys = ["origin_station_id", "destination_station_id"]
    metrics = {
        "trips": count("*"),
        "on_time_pct": on_time_pct(),
        "avg_delay_minutes": mean_delay(),
    }
    return (
        trips.dropna(subset=route_keys)
        .groupBy(*route_keys)
        .agg(*alias_columns(**metrics))
        .transform(with_station, stations, "origin_station_id", "origin")
        .transform(with_station, stations, "destination_station_id", "destination")
        .withColumn("distance_km", distance_km("origin", "destination"))
        .selectExpr(
            *route_keys,
            "origin.station_name AS origin_name",
            "destination.station_name AS destination_name",
            "distance_km",
            *metrics,
        )
    )


def compute_segment_delay_gains(raw_events: DataFrame) -> DataFrame:
    """Aggregate delay changes between a trip's consecutive events by pair of distinct stations."""
    events = coherent_events(raw_events).filter(isnotnull(delay_seconds()))
    event_delays = deduplicate_by_timestamp(events).select(
        "trip_id",
        "event_timestamp",
        *alias_columns(station=col("current_station_id"), delay=delay_seconds()),
    )
    return (
        TRIP_TIMELINE.neighbours(event_delays, ["station", "delay"])
        .filter("previous.station != station")
        .selectExpr(
            "previous.station AS from_station_id",
            "station AS to_station_id",
            "delay - previous.delay AS gain",
        )
        .groupBy("from_station_id", "to_station_id")
        .agg(
            *alias_columns(
                passages=count("*"),
                worsened=expr("count_if(gain > 0)"),
                avg_gain_seconds=avg("gain"),
                max_gain_seconds=F.max("gain"),
            )
        )
    )
