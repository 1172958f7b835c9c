"""Data quality checks on the consolidated trips in Silver."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, expr, isnull, struct, when

from triplake.functions import rules
from triplake.functions.text import strip
from triplake.functions.times import utc_date
from triplake.operators.events import parse_timestamps, recency_key
from triplake.operators.frames import (
    with_pushdown_barrier,
    alias_columns,
    union_by_name,
)
from triplake.operators.joins import DuplicateKeyStats
from triplake.operators.merge import join_stored_rows, stored_recency_key
from triplake.operators.payloads import get_string_field, with_parsed_json
from triplake.schema import JOURNEY_TIMES
from triplake.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)


def log_duplicates(stats: DuplicateKeyStats) -> None:
    """Log an integrity error if any trip has several rows."""
    if stats.keys:
        log.error("integrity error: %d trips have several rows, among them %r", *stats)


def audit_trip_uniqueness(
    after: DataFrame, before: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Return each trip's post-load row count, valid update count and whether it existed before.

    A trip dropped by the load appears with 0 occurrences. Duplicates are also logged.
    """
    updates = parse_timestamps(raw_events, JOURNEY_TIMES).filter(
        rules.has_valid_time_order()
    )
    tagged_ids = union_by_name(
        after.selectExpr("trip_id", "'after' AS seen"),
        updates.selectExpr("trip_id", "'update' AS seen"),
        before.selectExpr("trip_id", "'before' AS seen"),
    )
    counts = tagged_ids.groupBy("trip_id").agg(
        *alias_columns(
            occurrences=expr("count_if(seen = 'after')"),
            updates=expr("count_if(seen = 'update')"),
            was_stored=expr("bool_or(seen = 'before')"),
        )
    )
    audit, duplicate_stats = ScratchFolder(after.sparkSession).keep_and_measure(
        counts, **DuplicateKeyStats.measures("trip_id", "occurrences")
    )
    log_duplicates(DuplicateKeyStats(**duplicate_stats))
    return audit


def build_change_feed(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify a full load's effect on each incoming trip: insert, update, unchanged or regress."""
    is_older = struct("event_timestamp") < struct("stored.event_timestamp")
    change_type = (
        when(isnull("stored.trip_id"), "insert")
        .when(recency_key() == stored_recency_key(), "unchanged")
        .when(is_older, "regress")
        .otherwise("update")
    )
    return (
        join_stored_rows(incoming, stored)
        .withColumn("change_type", change_type)
        .selectExpr(
            "trip_id",
            "change_type",
            "stored.delay_status AS old_status",
            "delay_status AS new_status",
            "stored.trip_date AS old_date",
            "trip_date AS new_date",
        )
    )


def find_rule_violations(trips: DataFrame) -> DataFrame:
    """Return one row per trip and violated business rule; the table itself enforces no rules."""
    actual = col("delay_minutes")
    expected = rules.delay_minutes()
    checks = {
        "time_order": rules.has_valid_time_order(),
        "delay": coalesce(
            F.abs(actual - expected) <= 0.001, equal_null(actual, expected)
        ),
        "flag": equal_null("is_delayed", rules.is_delayed()),
        "status": equal_null("delay_status", rules.delay_status()),
        "trip_date": equal_null("trip_date", utc_date("event_timestamp")),
    }
    return (
        trips.select("trip_id", "processed_at", *alias_columns(**checks))
        .unpivot(["trip_id", "processed_at"], list(checks), "rule_name", "holds")
        .filter("NOT holds")
        .select("trip_id", "rule_name", "processed_at")
    )


def find_missing_trips(
    schema_rejects: DataFrame,
    temporal_rejects: DataFrame,
    raw_events: DataFrame,
    trips: DataFrame,
) -> DataFrame:
    """Find trips that are missing from the metrics because all their events were rejected."""
    payloads = with_parsed_json(
        schema_rejects.select("original_payload"), "element", "original_payload"
    )
    raw_ids = payloads.select(get_string_field("element", "trip_id").alias("trip_id"))
    rejected_ids = with_pushdown_barrier(
        raw_ids.withColumn("trip_id", strip("trip_id")), ["trip_id"]
    )
    bronze_tag = when(rules.has_valid_time_order(), "sound").otherwise(
        "bronze_incoherent"
    )
    tagged_ids = union_by_name(
        rejected_ids.filter("trip_id != ''").selectExpr(
            "trip_id", "'schema_rejected' AS seen"
        ),
        temporal_rejects.selectExpr("trip_id", "'temporal_rejected' AS seen"),
        parse_timestamps(raw_events, JOURNEY_TIMES).select(
            "trip_id", bronze_tag.alias("seen")
        ),
        trips.selectExpr("trip_id", "'sound' AS seen"),
    )
    tags = ("schema_rejected", "temporal_rejected", "bronze_incoherent", "sound")
    return (
        tagged_ids.groupBy("trip_id")
        .agg(*(expr(f"count_if(seen = '{tag}') AS {tag}") for tag in tags))
        .filter("sound = 0")
        .drop("sound")
    )
