"""Data quality queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.events import coherent_events, get_latest_events, to_silver
from triplake.quality import completion, events, intake, trips
from triplake.sources.snapshot import Snapshot, bronze_events, silver_trips


def payload_explode(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per request element, before validation."""
    return intake.list_payload_elements(Snapshot(spark, snapshot_dir).ingest.read())


def gate_field_errors(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the fields that would fail validation and their errors, without writing anything."""
    return intake.find_field_errors(Snapshot(spark, snapshot_dir).ingest.read())


def ingest_funnel_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count received elements by ingest date and outcome."""
    return intake.compute_daily_funnel(Snapshot(spark, snapshot_dir).ingest.read())


def payload_schema_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in request payloads."""
    return intake.profile_schema_drift(Snapshot(spark, snapshot_dir).ingest.read())


def dead_letter_error_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each day's dead letters by field and error type."""
    return intake.profile_dead_letter_errors(
        Snapshot(spark, snapshot_dir).schema_rejects.read()
    )


def event_rule_verdicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each Bronze event's timestamps, time-order check result, delay, status and date."""
    return events.evaluate_event_rules(bronze_events(spark, snapshot_dir))


def bronze_field_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the completeness of each event field per ingest date."""
    return events.profile_fields(bronze_events(spark, snapshot_dir))


def event_id_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find event IDs shared by different events."""
    return events.find_id_conflicts(bronze_events(spark, snapshot_dir))


def event_lateness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure how late and how far out of order each operator's events arrive."""
    return events.measure_lateness(bronze_events(spark, snapshot_dir))


def contested_trip_states(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find trips whose latest state is ambiguous."""
    return events.find_ambiguous_states(bronze_events(spark, snapshot_dir))


def station_reference_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check station references in the telemetry against the station catalogue."""
    snapshot = Snapshot(spark, snapshot_dir)
    return events.audit_station_references(
        snapshot.bronze.read(), snapshot.stations.read()
    )


def latest_per_trip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Dry-run the load and return the row it would merge for each trip in Bronze."""
    latest_events = get_latest_events(
        coherent_events(bronze_events(spark, snapshot_dir))
    )
    return to_silver(latest_events).drop("processed_at")


def silver_change_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which trips a full load would insert, update, leave unchanged or regress."""
    incoming = latest_per_trip(spark, snapshot_dir)
    return trips.build_change_feed(incoming, silver_trips(spark, snapshot_dir))


def silver_rule_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find Silver trips that violate a business rule."""
    return trips.find_rule_violations(silver_trips(spark, snapshot_dir))


def lost_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find trips that have only rejected events."""
    snapshot = Snapshot(spark, snapshot_dir)
    return trips.find_missing_trips(
        snapshot.schema_rejects.read(),
        snapshot.temporal_rejects.read(),
        snapshot.bronze.events(),
        snapshot.silver.read(),
    )


def trip_record_completion(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each trip's latest state, forward-filling missing values from earlier events."""
    return completion.forward_fill_trips(bronze_events(spark, snapshot_dir))
