"""Data quality checks for accepted events in Bronze."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull

from triplake.functions import rules
from triplake.functions.measures import STATUS_COLUMNS, sum_if
from triplake.functions.text import is_blank
from triplake.functions.times import (
    DAY,
    HOUR,
    parse_timestamp,
    period_index,
    seconds_between,
    utc_date,
)
from triplake.operators.events import deduplicate_events, parse_timestamps, with_delay
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.ordered import SlicedOrder
from triplake.operators.quantiles import percentile, with_cumulative_counts
from triplake.schema import EVENT_FIELDS, TIME_FIELDS


def evaluate_event_rules(raw_events: DataFrame) -> DataFrame:
    """Evaluate the load rules on every event, without filtering or deduplication."""
    return with_delay(parse_timestamps(raw_events)).select(
        "trip_id",
        "event_id",
        *TIME_FIELDS,
        rules.inversion_reason().alias("reason_human"),
        "delay_minutes",
        "is_delayed",
        "delay_status",
        utc_date("event_timestamp").alias("trip_date"),
    )


def profile_fields(raw_events: DataFrame) -> DataFrame:
    """Count null, blank, unparseable and distinct values per field and ingest date."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in EVENT_FIELDS)
    # Pre-aggregate by value, so each distinct value is checked once per field and date.
    value_counts = (
        raw_events.selectExpr(
            "ingest_date",
            f"stack({len(EVENT_FIELDS)}, {stack_args}) AS (field_name, value)",
        )
        .groupBy("ingest_date", "field_name", "value")
        .agg(count("*").alias("rows"))
    )
    is_unparseable = col("field_name").isin(*TIME_FIELDS) & isnull(
        parse_timestamp("value")
    )
    return (
        value_counts.withColumns(
            {"blank": is_blank("value"), "unreadable": is_unparseable}
        )
        .groupBy("ingest_date", "field_name")
        .agg(
            *alias_columns(
                total_rows=F.sum("rows"),
                null_values=sum_if("value IS NULL", "rows"),
                blank_values=sum_if("blank", "rows"),
                unreadable_values=sum_if("unreadable AND value IS NOT NULL", "rows"),
                distinct_values=count("value"),
            )
        )
    )


def find_id_conflicts(raw_events: DataFrame) -> DataFrame:
    """Find event ids shared by different events. Duplicates of one event are not a conflict."""
    events_with_id = raw_events.filter("event_id != ''")
    duplicate_ids = events_with_id.groupBy("event_id").count().filter("count > 1")
    return (
        deduplicate_events(events_with_id.join(duplicate_ids, "event_id", "left_semi"))
        .groupBy("event_id")
        .agg(
            *alias_columns(
                total_rows=F.sum("copies"),
                variants=count("*"),
                trips=count_distinct("trip_id"),
                first_ingested_at=F.min("first_ingested_at"),
                last_ingested_at=F.max("last_ingested_at"),
            )
        )
        .filter("variants > 1")
    )


def measure_lateness(raw_events: DataFrame) -> DataFrame:
    """Compute ingestion lag statistics and out-of-order event counts per operator."""
    event_counts = (
        parse_timestamps(raw_events, ["event_timestamp"])
        .filter("event_timestamp IS NOT NULL")
        .groupBy("trip_id", "ingested_at", "event_timestamp", "operator")
        .agg(count("*").alias("rows"))
    )
    # Break ties by event time, so a row can only be out of order relative to an earlier ingestion.
    ingest_order = SlicedOrder(
        ["trip_id"], ["ingested_at", "event_timestamp", "operator"]
    )
    lag_counts = (
        ingest_order.running(event_counts, maxima={"newest": "event_timestamp"})
        .groupBy(
            "operator", seconds_between("event_timestamp", "ingested_at").alias("lag")
        )
        .agg(
            *alias_columns(
                rows=F.sum("rows"), overtaken=sum_if("newest > event_timestamp", "rows")
            )
        )
    )
    return (
        with_cumulative_counts(lag_counts, ["operator"], "lag", "rows", slice_width=DAY)
        .groupBy("operator")
        .agg(
            *alias_columns(
                reports=F.sum("rows"),
                out_of_order=F.sum("overtaken"),
                clock_ahead=sum_if("lag < 0", "rows"),
                over_hour=sum_if(f"lag > {HOUR}", "rows"),
                over_day=sum_if(f"lag > {DAY}", "rows"),
                median_lag_seconds=percentile("lag", 50),
                p99_lag_seconds=percentile("lag", 99),
            )
        )
    )


def find_ambiguous_states(raw_events: DataFrame) -> DataFrame:
    """Find trips whose latest valid events tie on timestamp or predate a quarantined event."""
    events = deduplicate_events(raw_events).filter("event_timestamp IS NOT NULL")
    status_count_expr = " + ".join(
        f"max(if(delay_status = '{status}', 1L, 0L))"
        for status in STATUS_COLUMNS.values()
    )
    states_by_timestamp = (
        with_delay(events)
        .groupBy(
            "trip_id", "event_timestamp", rules.has_valid_time_order().alias("coherent")
        )
        .agg(*alias_columns(events=count("*"), statuses=expr(status_count_expr)))
        .selectExpr(
            "trip_id",
            "event_timestamp",
            "if(coherent, struct(event_timestamp AS at, events, statuses), NULL) AS state",
            "if(coherent, 0, events) AS rejected",
        )
    )

    def get_latest_state(df: DataFrame, *keys: str) -> DataFrame:
        """Return each group's latest valid state and the count of newer rejected events."""
        return (
            df.withColumn("state_at", F.max("state.at").over(Window.partitionBy(*keys)))
            .groupBy(*keys)
            .agg(
                *alias_columns(
                    state=F.max("state"),
                    rejected=sum_if(
                        "nvl(event_timestamp > state_at, true)", "rejected"
                    ),
                    event_timestamp=F.max("event_timestamp"),
                )
            )
        )

    # Pre-aggregate to limit skew: a high-volume trip enters the second stage with one row per hour.
    hourly_states = get_latest_state(
        states_by_timestamp.withColumn("hour", period_index("event_timestamp", HOUR)),
        "trip_id",
        "hour",
    )
    return (
        get_latest_state(hourly_states, "trip_id")
        .filter("state.events > 1 OR (state IS NOT NULL AND rejected > 0)")
        .selectExpr(
            "trip_id",
            "state.at AS state_at",
            "state.events AS tied_events",
            "state.statuses AS tied_statuses",
            "rejected AS newer_rejected",
        )
    )


def audit_station_references(raw_events: DataFrame, stations: DataFrame) -> DataFrame:
    """Check events against `stations` for unknown ids, unused stations and name mismatches."""
    unpivot_expr = """stack(3, 'current', current_station_id, current_station_name,
                        'origin', origin_station_id, NULL,
                        'destination', destination_station_id, NULL)"""
    reference_counts = (
        raw_events.selectExpr(f"{unpivot_expr} AS (role, station_id, spelling)")
        .filter("station_id IS NOT NULL")
        .groupBy("station_id", "role", "spelling")
        .agg(count("*").alias("rows"))
    )
    finding_expr = """CASE WHEN station_name IS NULL THEN 'unknown'
                      WHEN sum(rows) IS NULL THEN 'unused' ELSE 'known' END"""
    station_lookup = stations.select("station_id", "station_name")
    return (
        union_by_name(
            reference_counts.join(station_lookup, "station_id", "left"), station_lookup
        )
        .groupBy("station_id", "station_name")
        .agg(
            *alias_columns(
                finding=expr(finding_expr),
                as_current=sum_if("role = 'current'", "rows"),
                as_origin=sum_if("role = 'origin'", "rows"),
                as_destination=sum_if("role = 'destination'", "rows"),
                name_mismatches=sum_if("spelling != station_name", "rows"),
            )
        )
    )
