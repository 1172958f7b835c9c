"""Historical trip states, reconstructed from Bronze because Silver overwrites them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from triplake.functions.measures import STATUS_COLUMNS
from triplake.functions.rules import has_valid_time_order
from triplake.operators.events import (
    TRIP_TIMELINE,
    coherent_events,
    deduplicate_by_timestamp,
    parse_timestamps,
    recency_key,
    with_delay,
)
from triplake.operators.frames import alias_columns


def build_status_history(raw_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each trip's delay status, with validity intervals."""
    events = with_delay(deduplicate_by_timestamp(coherent_events(raw_events)))
    partial_runs = TRIP_TIMELINE.runs(
        events, "delay_status", reports=count("*"), worst=F.max("delay_minutes")
    )
    return partial_runs.groupBy(
        "trip_id", expr("int(run_no) AS version_no"), "delay_status"
    ).agg(
        *alias_columns(
            valid_from=F.min("start"),
            valid_to=F.max("next_start"),
            reports=F.sum("reports"),
            max_delay_minutes=F.max("worst"),
        )
    )


def reconstruct_nightly_counts(raw_events: DataFrame) -> DataFrame:
    """Reconstruct the trip counts and restatements that each nightly load would have published.

    Each trip is evaluated only on dates with events, so its window holds at most one row per
    calendar day. The published counts are running totals of the resulting daily deltas.
    """
    daily_latest = (
        parse_timestamps(raw_events)
        .groupBy("trip_id", col("ingest_date").alias("report_date"))
        .agg(F.max(when(has_valid_time_order(), recency_key())).alias("latest"))
    )
    trip_window = Window.partitionBy("trip_id").orderBy("report_date")
    states = daily_latest.withColumn("latest", F.max("latest").over(trip_window))
    changes = (
        with_delay(states.select("*", "latest.*"))
        .withColumn("status", expr("if(latest IS NULL, NULL, delay_status)"))
        .withColumn("before", lag("status").over(trip_window))
    )

    deltas = {"total_trips": expr("count(status) - count(before)")} | {
        name: expr(f"count_if(status = '{status}') - count_if(before = '{status}')")
        for name, status in STATUS_COLUMNS.items()
    }
    daily_deltas = changes.groupBy("report_date").agg(
        *alias_columns(**deltas, restated_trips=expr("count_if(status != before)"))
    )
    cumulative_window = Window.orderBy("report_date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in deltas}
    )
