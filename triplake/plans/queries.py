"""Run jobs against a snapshot and return their output.

The snapshot is read-only. Each job writes to its own sandbox lake, so these functions can also
be used to dry-run a load on exported production data.
"""

import math
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from triplake.functions.times import parse_timestamp
from triplake.operators.events import parse_timestamps
from triplake.operators.frames import create_single_row_df, union_by_name
from triplake.plans import maintenance, recovery, retention
from triplake.plans.end_to_end import run_end_to_end
from triplake.plans.gold import refresh_gold
from triplake.plans.ingest import ingest, issue_receipts, explode_receipts
from triplake.plans.load import (
    LoadCounts,
    LoadSettings,
    compute_control_totals,
    load,
    run_full_load,
    load_new_dates,
    quarantine_incoherent_events,
    scan_events,
    store_scan,
)
from triplake.quality.trips import audit_trip_uniqueness
from triplake.reports.punctuality import kpis
from triplake.schema import (
    BIGINT,
    EVENT_FIELDS,
    TEMPORAL_REJECT_SCHEMA,
    TIME_FIELDS,
    record,
)
from triplake.session import run_concurrently
from triplake.sources.lake import Lake
from triplake.sources.reader import SilverReader
from triplake.sources.scratch import ScratchFolder
from triplake.sources.snapshot import Snapshot

# Sandbox loads use a fixed clock, so that their results can be reproduced and compared.
FIXED_CLOCK_SETTINGS = LoadSettings(processed_at=datetime(2026, 4, 20, tzinfo=UTC))
# The batch id used when writing snapshot rows to a sandbox.
_BATCH_ID = "snapshot"


def _ingest_into_sandbox(spark: SparkSession, snapshot_dir: str) -> Lake:
    lake = Lake.sandbox(spark)
    ingest(Snapshot(spark, snapshot_dir).ingest.read(), lake, _BATCH_ID)
    return lake


def _ingest_with_receipts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    requests = Snapshot(spark, snapshot_dir).ingest.read()
    return issue_receipts(
        requests, _ingest_into_sandbox(spark, snapshot_dir), _BATCH_ID
    )


def _restore_sandbox(spark: SparkSession, snapshot_dir: str) -> tuple[Snapshot, Lake]:
    snapshot = Snapshot(spark, snapshot_dir)
    return snapshot, Lake.sandbox(spark, snapshot.silver.read())


def _restore_bronze(snapshot: Snapshot, lake: Lake) -> None:
    lake.bronze.write(snapshot.bronze.events(), _BATCH_ID, compressed=True)


def _load_into_sandbox(
    spark: SparkSession, snapshot: Snapshot
) -> tuple[Lake, LoadCounts]:
    """Load all of Bronze into a new sandbox, scanning Bronze and restoring Silver concurrently."""
    with ScratchFolder(spark) as scratch:
        lake, scan = run_concurrently(
            spark,
            lambda: Lake.sandbox(spark, snapshot.silver.read()),
            lambda: scan_events(snapshot.bronze.events(), scratch),
        )
        store_scan(scan, lake, FIXED_CLOCK_SETTINGS)
    return lake, scan.counts


def ingest_to_bronze(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the requests and return the accepted, normalized events from Bronze."""
    events = _ingest_into_sandbox(spark, snapshot_dir).bronze.events()
    return parse_timestamps(events).select(*EVENT_FIELDS, "ingest_date")


def ingest_dead_letters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the requests and return a flattened dead-letter record per rejected element."""
    return (
        _ingest_into_sandbox(spark, snapshot_dir)
        .schema_rejects.read()
        .selectExpr(
            "request_id",
            "element_no",
            "ingest_date",
            "rejected_at_stage",
            "reason_code",
            "array_join(flatten(errors.loc), ',') AS failed_fields",
            "array_join(reasons_human, '; ') AS reasons",
            "original_payload",
        )
    )


def ingest_scoreboard(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the requests and return the received, accepted and rejected counts per request."""
    return _ingest_with_receipts(spark, snapshot_dir).select(
        "request_id", "received", "accepted", "rejected"
    )


def ingest_receipts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the requests and return each element's output file, as listed on its receipt."""
    return explode_receipts(_ingest_with_receipts(spark, snapshot_dir))


def bronze_to_silver(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Restore Bronze as JSON files, run the full load into a new table and return that table."""
    lake = Lake.sandbox(spark)
    _restore_bronze(Snapshot(spark, snapshot_dir), lake)
    run_full_load(lake, FIXED_CLOCK_SETTINGS)
    return lake.silver.read_or_empty()


def silver_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert Bronze into the existing Silver table and return the whole table."""
    lake, _ = _load_into_sandbox(spark, Snapshot(spark, snapshot_dir))
    return lake.silver.read()


def temporal_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run temporal validation on Bronze and return the quarantined records."""
    reject_folder = Lake.sandbox(spark).temporal_rejects
    quarantine_incoherent_events(
        Snapshot(spark, snapshot_dir).bronze.events(), reject_folder
    )
    return reject_folder.read().select(*TEMPORAL_REJECT_SCHEMA.names, "ingest_date")


def load_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load Bronze into the existing Silver table and return the control totals."""
    lake, counts = _load_into_sandbox(spark, Snapshot(spark, snapshot_dir))
    totals = vars(compute_control_totals(counts, lake))
    return create_single_row_df(spark, record(**dict.fromkeys(totals, BIGINT)), totals)


def requests_to_punctuality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw requests and return the punctuality KPIs."""
    requests = Snapshot(spark, snapshot_dir).ingest.read()
    return run_end_to_end(Lake.sandbox(spark), requests, batch_id=_BATCH_ID)


def reprocess_and_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the KPIs from the same reader before a load, and after the load and a refresh."""
    snapshot, lake = _restore_sandbox(spark, snapshot_dir)
    reader = SilverReader(lake.silver)

    def collect_kpis(stage: str, refresh: bool) -> DataFrame:
        stage_kpis = kpis(reader.trips(refresh)).select(lit(stage).alias("stage"), "*")
        return create_single_row_df(
            spark, stage_kpis.schema, stage_kpis.first().asDict()
        )

    kpis_before = collect_kpis("before", refresh=False)
    load(snapshot.bronze.events(), lake, FIXED_CLOCK_SETTINGS)
    return union_by_name(kpis_before, collect_kpis("after", refresh=True))


def single_record_proof(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load Bronze into the existing Silver table and return row and update counts per trip."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake, _ = _load_into_sandbox(spark, snapshot)
    return audit_trip_uniqueness(
        lake.silver.read(), snapshot.silver.read(), snapshot.bronze.events()
    )


def silver_incremental_load(
    spark: SparkSession, snapshot_dir: str, num_runs: int = 3
) -> DataFrame:
    """Load Bronze in several incremental runs of whole ingest dates and return the final table."""
    snapshot, lake = _restore_sandbox(spark, snapshot_dir)
    dates_per_run = math.ceil(len(snapshot.bronze.versions()) / num_runs)
    for _ in range(num_runs):
        load_new_dates(snapshot.bronze, lake, max_dates=dates_per_run)
    return lake.silver.read().drop("processed_at")


def silver_reclassify(
    spark: SparkSession, snapshot_dir: str, threshold: float = 15
) -> DataFrame:
    """Apply a new delay threshold to Silver and return each trip's new and previous status."""
    snapshot, lake = _restore_sandbox(spark, snapshot_dir)
    maintenance.reclassify(lake.silver, threshold)
    previous_statuses = snapshot.silver.read().selectExpr(
        "trip_id", "delay_status AS previous_status"
    )
    return (
        lake.silver.read()
        .select("trip_id", "trip_date", "delay_minutes", "is_delayed", "delay_status")
        .join(previous_statuses, "trip_id")
    )


def gold_daily_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build Gold from Silver, load Bronze, refresh the affected dates and return Gold."""
    snapshot, lake = _restore_sandbox(spark, snapshot_dir)
    refresh_gold(lake)
    load(snapshot.bronze.events(), lake, FIXED_CLOCK_SETTINGS)
    refresh_gold(lake)
    return lake.gold.read()


def schema_reject_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Replay dead letters with backfilled station ids and return the recovery status of each."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    recovery.replay_schema_rejects(
        snapshot.schema_rejects.read(), snapshot.stations.read(), lake
    )
    recovered = lake.bronze.read().withColumn(
        "event_timestamp", parse_timestamp("event_timestamp")
    )
    return union_by_name(
        recovered.selectExpr(
            "reject_id",
            "true AS recovered",
            "trip_id",
            "current_station_id",
            "event_timestamp",
        ),
        lake.unrecovered.read().selectExpr("reject_id", "false AS recovered"),
    )


def temporal_reject_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Swap the inverted times of quarantined events, merge them and return the changed trips."""
    snapshot, lake = _restore_sandbox(spark, snapshot_dir)
    changes = recovery.repair_temporal_rejects(
        snapshot.temporal_rejects.read(), lake, FIXED_CLOCK_SETTINGS
    )
    return changes.select(
        "trip_id", "change_type", *TIME_FIELDS, "delay_minutes", "delay_status"
    )


def temporal_reject_compaction(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate the temporal rejects into a new folder and return its contents."""
    rejects = Snapshot(spark, snapshot_dir).temporal_rejects.read()
    output_folder = Lake.sandbox(spark).temporal_rejects
    return maintenance.compact_temporal_rejects(rejects, output_folder.location)


def bronze_compaction(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build and return the typed, deduplicated archive of Bronze events."""
    archive = Lake.sandbox(spark).archive
    maintenance.compact_bronze(Snapshot(spark, snapshot_dir).bronze.events(), archive)
    return archive.read().drop(archive.date_column)


def bronze_retention(
    spark: SparkSession, snapshot_dir: str, cutoff: date = date(2026, 4, 6)
) -> DataFrame:
    """Expire old events that no load needs and return both the remaining and expired events."""
    lake = Lake.sandbox(spark)
    _restore_bronze(Snapshot(spark, snapshot_dir), lake)
    retention.expire_events(lake, cutoff)
    retention_outcome = when(col("ingest_date") < lit(cutoff), "retained").otherwise(
        "recent"
    )
    events = union_by_name(
        lake.bronze.events().withColumn("outcome", retention_outcome),
        lake.expired.events().withColumn("outcome", lit("archived")),
    )
    return parse_timestamps(events).drop("ingest_date")


def ingest_day_retraction(
    spark: SparkSession, snapshot_dir: str, day: date = date(2026, 3, 23)
) -> DataFrame:
    """Load Bronze, retract one ingest date and return the trips changed by the retraction."""
    snapshot, lake = _restore_sandbox(spark, snapshot_dir)
    _restore_bronze(snapshot, lake)
    with ScratchFolder(spark) as scratch:
        scan = scan_events(lake.bronze.events(), scratch, suspect=day)
        load(scan, lake, FIXED_CLOCK_SETTINGS)
        return retention.retract_ingest_date(
            lake, day, snapshot.silver.read(), FIXED_CLOCK_SETTINGS, scan
        )
