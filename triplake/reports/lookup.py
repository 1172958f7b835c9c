"""Current and point-in-time lookups by trip ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from triplake.operators.events import coherent_events, recency_key, with_delay
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.joins import (
    DuplicateKeyStats,
    join_groups,
    look_up,
    salted_semi_join,
)
from triplake.operators.ordered import SlicedOrder
from triplake.quality.trips import log_duplicates


def find_trip(trips: DataFrame, trip_id: str) -> DataFrame:
    """Return the latest row that exactly matches `trip_id`, if any. Duplicates are logged."""
    matches = trips.filter(col("trip_id") == lit(trip_id))
    log_duplicates(DuplicateKeyStats(int(matches.count() > 1), trip_id))
    return matches.orderBy(desc(recency_key())).limit(1)


def find_trips(trips: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match each lookup by exact trip ID, returning a `found` flag and the stored row, if any."""
    requests = lookups.select("lookup_id", "trip_id")
    results, duplicate_stats = look_up(requests, trips, "trip_id", "lookup_id")
    log_duplicates(duplicate_stats)
    detail_cols = [f"answer.{name}" for name in trips.columns if name != "trip_id"]
    return results.selectExpr(
        "lookup_id", "answer IS NOT NULL AS found", "trip_id", *detail_cols
    )


def get_states_as_of(raw_events: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup, return the trip's latest event ingested at or before `requested_at`.

    Joining lookups directly to events would create a large cross product for hot trips. Instead,
    they are unioned into one timeline per trip that tracks a running count and the latest event.
    """
    matched_events = salted_semi_join(
        raw_events, lookups, "trip_id", ["ingested_at", "event_id"]
    )
    events_by_ingest_time = (
        coherent_events(matched_events)
        .groupBy("trip_id", col("ingested_at").alias("moment"))
        .agg(*alias_columns(events=count("*"), event=F.max(recency_key())))
    )
    requests = lookups.selectExpr("trip_id", "requested_at AS moment", "lookup_id")
    request_times = requests.selectExpr("trip_id", "moment", "true AS asked").distinct()
    # `asked` is null for events, so they sort before a lookup with the same timestamp.
    states = SlicedOrder(["trip_id"], ["moment", "asked"]).running(
        union_by_name(events_by_ingest_time, request_times),
        sums={"known_events": "events"},
        maxima={"latest": "event"},
        keep="asked",
    )
    results = with_delay(states.select("trip_id", "moment", "known_events", "latest.*"))
    return join_groups(requests, results, ["trip_id", "moment"]).selectExpr(
        "lookup_id",
        "known_events",
        "event_timestamp",
        "event_id",
        "current_station_id",
        "delay_minutes",
        "if(known_events > 0, delay_status, NULL) AS delay_status",
    )
