"""Remove events from Bronze: expire old events and retract faulty ingest dates."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from triplake.operators.events import (
    coherent_events,
    get_latest_events,
    recency_key,
    to_silver,
)
from triplake.operators.frames import union_by_name
from triplake.operators.merge import stored_recency_key
from triplake.plans.load import DEFAULT_SETTINGS, LoadSettings, ScanResult
from triplake.schema import DATE, SILVER_COLUMNS
from triplake.session import run_concurrently
from triplake.sources.files import Day
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder
from triplake.sources.tables import collect_days, build_date_filter, to_day_set

_REPORT_COLUMNS = (
    "event_timestamp",
    "event_id",
    "delay_minutes",
    "delay_status",
    "trip_date",
)


def expire_events(lake: Lake, cutoff: date) -> set[Day]:
    """Move events ingested before `cutoff` to `lake.expired` and return the affected dates.

    Each trip's latest valid event is retained regardless of age, so a full load still produces the
    same Silver table. If it has duplicates, one of the most recently ingested is retained. Rows are
    moved unmodified, partitions from `cutoff` onwards are only read, and changes to both folders
    are committed together. The new files are compressed.
    """
    with ScratchFolder(lake.spark) as scratch, lake.bronze.staging.change() as change:
        stored_days = lake.bronze.stored_days()
        old_days = {day for day in stored_days if day and day < cutoff.isoformat()}
        if not (sorted_days := sorted(old_days)):
            return set()

        old_events, metrics_before = scratch.keep_and_measure(
            lake.bronze.read_days(old_days).withColumn(
                "row_no", monotonically_increasing_id()
            ),
            sizes=_count_rows_per_day(sorted_days),
        )
        sort_key = struct(recency_key(), "ingested_at", "row_no", "ingest_date")
        retained_ids, metrics_after = scratch.keep_and_measure(
            coherent_events(
                union_by_name(
                    old_events, lake.bronze.events(stored_days - old_days | {None})
                )
            )
            .groupBy("trip_id")
            .agg(F.max(sort_key).alias("latest"))
            .select("latest.row_no", "latest.ingest_date")
            .filter("row_no IS NOT NULL"),
            sizes=_count_rows_per_day(sorted_days),
        )
        # Skip partitions with nothing to expire in the join; most already processed ones qualify.
        row_counts = zip(
            sorted_days, metrics_before["sizes"], metrics_after["sizes"], strict=True
        )
        if not (
            days_to_rewrite := [
                day for day, before, after in row_counts if after < before
            ]
        ):
            return set()

        # One join feeds both outputs. A hash join built on the narrow side avoids sorting the events.
        retained_flags = retained_ids.selectExpr("row_no", "true AS decides").hint(
            "shuffle_hash"
        )
        observation, batch_id = Observation(), uuid4().hex
        flagged_events = (
            old_events.filter(build_date_filter("ingest_date", days_to_rewrite))
            .join(retained_flags, "row_no", "left")
            .observe(
                observation,
                collect_days("if(decides, NULL, ingest_date)").alias("days"),
            )
            .withColumn("batch_no", expr("if(decides, 1, 0)"))
        )
        expired, retained = lake.expired.draft(
            change, flagged_events, [batch_id, "retained"]
        )
        affected_days = to_day_set(observation.get["days"]) - {None}
        run_concurrently(
            lake.spark,
            lambda: lake.expired.add(change, expired, batch_id, compressed=True),
            lambda: lake.bronze.replace_days(
                change, retained, affected_days, "retained"
            ),
        )
    return affected_days


def _count_rows_per_day(days: list[str]) -> Column:
    """Build an aggregate that returns an array of row counts, one per ingest date in `days` order."""
    return array(
        *(count_if(col("ingest_date") == lit(day).try_cast(DATE)) for day in days)
    )


def retract_ingest_date(
    lake: Lake,
    day: date,
    baseline: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
    scan: ScanResult | None = None,
) -> DataFrame:
    """Roll back one ingest date, move its events to `lake.withdrawn` and return the changes.

    The result matches a full load of the other dates into `baseline`, the Silver table before
    Bronze was loaded. A trip is `replaced` by its latest remaining event if that differs from the
    stored row. If no event remains, it is `restored` from the baseline, or `deleted` if absent there.

    Silver is corrected first and the events are moved last, so an interrupted run is safe to retry.
    If `scan` covers all current Bronze data with `suspect=day`, no other ingest date is read.
    """
    if scan and scan.suspect != day:
        raise ValueError(f"the scan was not made for a withdrawal of {day}")
    lake.bronze.staging.finish()
    lake.temporal_rejects.staging.finish()
    lake.silver.prepare()
    scratch = ScratchFolder(lake.spark)
    days = {day.isoformat()}
    affected_trips = scratch.keep(
        to_silver(get_latest_events(coherent_events(lake.bronze.events(days)))).select(
            "trip_id", "trip_date"
        )
    )
    stored_trips = lake.silver.read_pinned(lake.silver.days_concerned(affected_trips))
    if scan:
        fallback_events = scan.condensed.filter("fallback IS NOT NULL").select(
            "trip_id", "fallback.*"
        )
    else:
        other_events = lake.bronze.events(lake.bronze.stored_days() - days | {None})
        # Aggregate before the join, so each task shuffles one row per trip instead of every event.
        latest_events = get_latest_events(coherent_events(other_events))
        fallback_events = latest_events.join(affected_trips, "trip_id", "left_semi")
    changes, metrics = scratch.keep_and_measure(
        _corrections(
            stored_trips.join(affected_trips, "trip_id", "left_semi"),
            to_silver(fallback_events, settings.threshold, settings.processed_at),
            baseline,
        ),
        left=collect_days("stored.trip_date"),
        entered=collect_days("nvl(corrected, stored).trip_date"),
    )
    if trip_days := to_day_set(*metrics.values()):
        corrected = changes.filter("corrected IS NOT NULL").select("corrected.*")
        unchanged = lake.silver.read_pinned(trip_days).join(
            changes, "trip_id", "left_anti"
        )
        lake.silver.overwrite_days(
            union_by_name(unchanged, corrected), trip_days, arrivals=corrected
        )

    if days <= lake.bronze.stored_days():
        with lake.bronze.staging.change() as change:
            lake.withdrawn.add(
                change, lake.bronze.read_days(days), uuid4().hex, compressed=True
            )
            lake.bronze.remove_days(change, days)
            lake.temporal_rejects.remove_days(change, days)

    return changes.join(
        lake.silver.read_pinned(trip_days), "trip_id", "left"
    ).selectExpr(
        "trip_id",
        "change_type",
        *(f"stored.{name} AS old_{name}" for name in _REPORT_COLUMNS),
        *(f"{name} AS new_{name}" for name in _REPORT_COLUMNS),
    )


def _corrections(
    stored: DataFrame, reloaded: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return the trips to change, with their `stored` row and `corrected` row (null for deletes)."""
    row_struct = f"struct({', '.join(SILVER_COLUMNS)})"
    return (
        stored.selectExpr("trip_id", f"{row_struct} AS stored")
        .join(reloaded.selectExpr("*", f"{row_struct} AS reloaded"), "trip_id", "left")
        .filter(isnull("reloaded") | (recency_key() != stored_recency_key()))
        .join(
            baseline.selectExpr("trip_id", f"{row_struct} AS earlier"),
            "trip_id",
            "left",
        )
        .selectExpr(
            "trip_id",
            "stored",
            "nvl(reloaded, earlier) AS corrected",
            """CASE WHEN reloaded IS NOT NULL THEN 'replaced'
                    WHEN earlier IS NOT NULL THEN 'restored' ELSE 'deleted' END AS change_type""",
        )
    )
