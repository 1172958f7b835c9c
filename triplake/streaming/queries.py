"""Queries that replay a snapshot as a stream of micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.times import parse_timestamp
from triplake.operators.frames import union_by_name
from triplake.session import unless_configured
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder
from triplake.sources.snapshot import Export, Snapshot
from triplake.streaming import event_views, request_views
from triplake.streaming.layers import start_ingest_stream, start_load_stream
from triplake.streaming.runner import replay
from triplake.streaming.view import LiveView


def _replay_view(view_class: type[LiveView], export: Export) -> DataFrame:
    view = view_class(export.spark, ScratchFolder(export.spark).location)
    # State partitions are never coalesced, so default to one per core unless configured.
    num_cores = str(export.spark.sparkContext.defaultParallelism)
    with unless_configured(export.spark, {"spark.sql.shuffle.partitions": num_cores}):
        query = view.start(replay(export))
    query.awaitTermination()
    return view.read()


def stream_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run streaming ingestion and return every accepted and rejected request element."""
    lake = Lake.sandbox(spark)
    start_ingest_stream(
        replay(Snapshot(spark, snapshot_dir).ingest), lake
    ).awaitTermination()
    common_cols = ("request_id", "element_no", "ingest_date")
    accepted_df = lake.bronze.read().withColumn(
        "event_timestamp", parse_timestamp("event_timestamp")
    )
    return union_by_name(
        accepted_df.selectExpr(
            *common_cols,
            "'ACCEPTED' AS outcome",
            "trip_id",
            "current_station_id",
            "event_timestamp"
        ),
        lake.schema_rejects.read().selectExpr(*common_cols, "reason_code AS outcome"),
    )


def stream_silver_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert Bronze into an empty Silver table in micro-batches and return the final table."""
    lake = Lake.sandbox(spark)
    start_load_stream(
        replay(Snapshot(spark, snapshot_dir).bronze), lake
    ).awaitTermination()
    return lake.silver.read_or_empty().drop("processed_at")


def stream_live_punctuality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count trips per operator and delay status directly from the raw requests."""
    return _replay_view(
        request_views.LivePunctuality, Snapshot(spark, snapshot_dir).ingest
    )


def stream_reject_rate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the validation reject rate over one-hour sliding windows."""
    return _replay_view(request_views.RejectRate, Snapshot(spark, snapshot_dir).ingest)


def stream_event_dedup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return distinct events, dropping duplicates as they arrive."""
    return _replay_view(
        event_views.DistinctEvents, Snapshot(spark, snapshot_dir).bronze
    )


def stream_station_windows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return report counts and delays per station and hour."""
    return _replay_view(event_views.StationBoard, Snapshot(spark, snapshot_dir).bronze)


def stream_delay_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the alerts raised for delays above 5, 15 and 30 minutes."""
    return _replay_view(event_views.DelayAlerts, Snapshot(spark, snapshot_dir).bronze)


def stream_reporting_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each trip's reporting sessions, split by gaps of inactivity."""
    return _replay_view(
        event_views.ReportingSessions, Snapshot(spark, snapshot_dir).bronze
    )


def stream_overdue_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return overdue trips that departed but never reported arrival at their destination."""
    return _replay_view(event_views.OverdueTrips, Snapshot(spark, snapshot_dir).bronze)
