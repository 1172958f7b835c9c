"""Load Bronze into Silver: validate timestamps, deduplicate by trip, and upsert."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from triplake.functions.measures import count_by_status, sum_if
from triplake.functions.rules import DELAY_THRESHOLD, DELAYED
from triplake.functions.times import utc_date
from triplake.operators.events import (
    build_audit_records,
    preaggregate_events,
    expand_incoherent_events,
    parse_timestamps,
    to_silver,
)
from triplake.operators.merge import Precedence
from triplake.session import run_concurrently
from triplake.sources.files import Day
from triplake.sources.folders import TemporalRejectFolder
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder
from triplake.sources.silver import BatchSummary
from triplake.sources.tables import collect_days_where, to_day_set

log = logging.getLogger(__name__)

# Loads that cover whole ingest dates share this batch id, so a date's rejects are stored once.
WHOLE_DATES = "load"


@dataclass(frozen=True)
class LoadSettings:
    """Load options: the delay threshold in minutes and the `processed_at` value (default: now).

    Spark holds a scan's file listing in memory, and Bronze may have one file per event.
    `dates_per_scan` limits the size of that listing and does not affect the result.
    """

    threshold: float = DELAY_THRESHOLD
    processed_at: datetime | None = None
    dates_per_scan: int = 31

    def __post_init__(self) -> None:
        if self.dates_per_scan < 1:
            raise ValueError("a scan must cover at least one date")


DEFAULT_SETTINGS = LoadSettings()


@dataclass(frozen=True)
class LoadCounts:
    """Counts of events read, temporal rejects, and distinct trips among the valid events."""

    events_read: int
    temporal_rejected: int
    unique_trips: int


@dataclass(frozen=True)
class ControlTotals(LoadCounts):
    """Load counts plus the Silver row counts after the load."""

    silver_rows: int
    delayed_trips: int


class ScanResult(NamedTuple):
    """The materialized output of `preaggregate_events` and the counts that a load needs."""

    condensed: DataFrame
    counts: LoadCounts
    # The Silver date partitions that the scanned trips belong to.
    trip_days: set[Day]
    # The ingest date that may be retracted; `condensed` has fallback events for its trips.
    suspect: date | None = None


class BronzeSource(Protocol):
    """A source of Bronze events, backed by a JSON folder or a Parquet export."""

    def events(self, days: Collection[Day] | None = None) -> DataFrame: ...

    def versions(self) -> dict[Day, str]: ...


def load(
    raw_events: DataFrame | ScanResult,
    lake: Lake,
    settings: LoadSettings = DEFAULT_SETTINGS,
    precedence: Precedence = Precedence.ALWAYS,
    batch_id: str = WHOLE_DATES,
    scanned: Sequence[DataFrame] = (),
) -> LoadCounts:
    """Quarantine Bronze events that fail temporal validation and upsert the rest into Silver.

    The events must include their ingest date, and are read and shuffled once. Empty input writes
    and creates nothing. `scanned` holds additional events for the same load, already reduced by
    `preaggregate_events`. To reuse the scan afterwards, call `scan_events` first and pass its
    result in place of both inputs.
    """
    with ScratchFolder(lake.spark) as scratch:
        is_scan = isinstance(raw_events, ScanResult)
        scan = raw_events if is_scan else scan_events(raw_events, scratch, scanned)
        store_scan(scan, lake, settings, precedence, batch_id)
    return scan.counts


def scan_events(
    raw_events: DataFrame,
    scratch: ScratchFolder,
    scanned: Sequence[DataFrame] = (),
    suspect: date | None = None,
) -> ScanResult:
    """Run the read phase of `load`: pre-aggregate and count events without modifying the lake.

    If `suspect` is set, the same pass computes the fallbacks needed to retract that ingest date.
    """
    preaggregated = preaggregate_events(
        parse_timestamps(raw_events), *scanned, suspect=suspect
    )
    materialized, metrics = scratch.keep_and_measure(
        preaggregated.withColumn("trip_date", utc_date("event_timestamp")),
        events_read=sum_if("true", "events"),
        temporal_rejected=sum_if("reason_human IS NOT NULL", "events"),
        unique_trips=expr("count_if(reason_human IS NULL)"),
        trip_days=collect_days_where("reason_human IS NULL", "trip_date"),
    )
    trip_days = to_day_set(metrics.pop("trip_days"))
    return ScanResult(materialized, LoadCounts(**metrics), trip_days, suspect)


def store_scan(
    scan: ScanResult,
    lake: Lake,
    settings: LoadSettings = DEFAULT_SETTINGS,
    precedence: Precedence = Precedence.ALWAYS,
    batch_id: str = WHOLE_DATES,
) -> None:
    """Run the write phase of `load`: write the rejects and merge the trips into Silver."""

    def write_rejects() -> None:
        if scan.counts.temporal_rejected:
            rejects = build_audit_records(expand_incoherent_events(scan.condensed))
            lake.temporal_rejects.replace_batch(rejects, batch_id)

    def merge_trips() -> None:
        if scan.counts.events_read:
            latest_events = scan.condensed.filter("reason_human IS NULL")
            trips = to_silver(latest_events, settings.threshold, settings.processed_at)
            lake.silver.merge(
                trips,
                precedence,
                BatchSummary(scan.counts.unique_trips, scan.trip_days),
            )

    run_concurrently(lake.spark, write_rejects, merge_trips)
    log.info("loaded into %s: %s", lake.silver.name, scan.counts)


def load_dates(
    bronze: BronzeSource,
    days: Collection[Day],
    lake: Lake,
    settings: LoadSettings = DEFAULT_SETTINGS,
    precedence: Precedence = Precedence.ALWAYS,
) -> LoadCounts:
    """Load whole ingest date partitions in one merge, listing and scanning them in chunks."""
    sorted_days = sorted(days, key=str)
    chunk_size = settings.dates_per_scan
    *earlier_chunks, last_chunk = [
        sorted_days[start : start + chunk_size]
        for start in range(0, len(days) or 1, chunk_size)
    ]
    with ScratchFolder(lake.spark) as scratch:
        scanned = [
            scratch.keep(preaggregate_events(parse_timestamps(bronze.events(chunk))))
            for chunk in earlier_chunks
        ]
        return load(
            bronze.events(last_chunk), lake, settings, precedence, scanned=scanned
        )


def compute_control_totals(counts: LoadCounts, lake: Lake) -> ControlTotals:
    """Combine the load counts with row counts read back from Silver."""
    row_count = delayed_count = 0
    if lake.silver.exists():
        row_count, delayed_count = (
            lake.silver.read_pinned().agg(count("*"), count_by_status(DELAYED)).first()
        )
    totals = ControlTotals(
        **vars(counts), silver_rows=row_count, delayed_trips=delayed_count
    )
    log.info("control totals of %s: %s", lake.silver.name, totals)
    return totals


def run_full_load(
    lake: Lake, settings: LoadSettings = DEFAULT_SETTINGS
) -> ControlTotals:
    """Load all of Bronze, overwriting the existing Silver row of every trip found in it."""
    lake.bronze.staging.finish()
    days = lake.bronze.stored_days() | {None}
    return compute_control_totals(load_dates(lake.bronze, days, lake, settings), lake)


def load_new_dates(
    bronze: BronzeSource,
    lake: Lake,
    settings: LoadSettings = DEFAULT_SETTINGS,
    max_dates: int | None = None,
) -> list[Day]:
    """Incrementally load pending ingest dates, oldest first, and return the dates loaded.

    A loaded date is reread only if it has received new files. An event replaces an existing row
    only if it is newer, so run order does not matter. The checkpoint is written last, so the next
    run retries the dates of an interrupted one.
    """
    loaded_versions = lake.loaded_dates.read()
    current_versions = bronze.versions()
    pending_days = (
        day
        for day in current_versions
        if loaded_versions.get(day) != current_versions[day]
    )
    days = sorted(pending_days, key=str)[:max_dates]
    if days:
        load_dates(bronze, days, lake, settings, Precedence.LATER_EVENT)
        lake.loaded_dates.write(
            loaded_versions | {day: current_versions[day] for day in days}
        )
    return days


def quarantine_incoherent_events(
    raw_events: DataFrame, reject_folder: TemporalRejectFolder
) -> int:
    """Quarantine the temporal rejects of whole ingest dates and return their count (no merge)."""
    with ScratchFolder(reject_folder.spark) as scratch:
        rejects, metrics = scratch.keep_and_measure(
            build_audit_records(parse_timestamps(raw_events)), events=count("*")
        )
        if metrics["events"]:
            reject_folder.replace_batch(rejects, WHOLE_DATES)
    log.info("quarantined %d events in %s", metrics["events"], reject_folder.location)
    return metrics["events"]
