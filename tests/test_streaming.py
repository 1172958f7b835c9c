"""Tests for streaming restart recovery and incremental output."""

import json
import os
from pathlib import Path

import pytest

from tests.builders import (
    at,
    event,
    payload,
    make_request_rows,
    rows,
    write_event_file,
    write_parquet,
)
from tests.comparison import assert_matches_sql
from tests.faults import stopping_at
from triplake import schema
from triplake.errors import TableNotReady
from triplake.plans.load import run_full_load
from triplake.sources import files
from triplake.sources.changelog import Changelog
from triplake.sources.lake import Lake
from triplake.sources.snapshot import Snapshot
from triplake.specs import load_sql_specs
from triplake.streaming.event_views import (
    DelayAlerts,
    DistinctEvents,
    OverdueTrips,
    ReportingSessions,
    StationBoard,
)
from triplake.streaming.layers import start_ingest_stream, start_load_stream
from triplake.streaming.request_views import LivePunctuality, RejectRate
from triplake.streaming.runner import replay

SPECS = load_sql_specs()


class FileStreamSource:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(self, spark, base_dir, record_schema):
        self.spark = spark
        self.folder = base_dir / "feed"
        self.record = record_schema
        self.folder.mkdir()

    def add(self, records):
        """Write records to a new file and return a streaming DataFrame over the source directory."""
        file_index = len(list(self.folder.iterdir()))
        write_parquet(self.folder / f"{file_index}.parquet", self.record, records)
        return self.spark.readStream.schema(self.record).parquet(str(self.folder))

    def show(self, view, records):
        """Append records, wait for the view to process them and return its rows."""
        view.start(self.add(records)).awaitTermination()
        return rows(view.read())


@pytest.fixture
def events(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, schema.BRONZE_EVENT_SCHEMA)


@pytest.fixture
def requests(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, schema.REQUEST_SCHEMA)


@pytest.mark.parametrize(
    ("view_class", "layer", "spec"),
    [
        (RejectRate, "ingest", "stream_reject_rate"),
        (LivePunctuality, "ingest", "stream_live_punctuality"),
        (DistinctEvents, "bronze", "stream_event_dedup"),
        (StationBoard, "bronze", "stream_station_windows"),
        (DelayAlerts, "bronze", "stream_delay_alerts"),
        (ReportingSessions, "bronze", "stream_reporting_sessions"),
        (OverdueTrips, "bronze", "stream_overdue_trips"),
    ],
)
def test_view_is_idempotent_on_batch_replay(
    spark, rough_snapshot, tmp_path, view_class, layer, spec
):
    input_stream = replay(getattr(Snapshot(spark, rough_snapshot), layer))
    view = view_class(spark, str(tmp_path))
    with stopping_at(view, "_publish", call_no=2, after=True):
        view.start(input_stream).awaitTermination()

    restarted_view = view_class(spark, str(tmp_path))
    query = restarted_view.start(input_stream)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert_matches_sql(restarted_view.read(), SPECS[spec], rough_snapshot)


def test_failure_between_ingest_writes_creates_no_duplicates(lake, requests):
    input_stream = requests.add(make_request_rows([payload("T1"), {}]))
    with stopping_at(lake.schema_rejects, "add"):
        start_ingest_stream(input_stream, lake).awaitTermination()
    input_stream = requests.add(make_request_rows(payload("T2"), None, first_id=1))
    start_ingest_stream(input_stream, lake).awaitTermination()

    assert rows(lake.bronze.events(), "trip_id") == [("T1",), ("T2",)]
    assert rows(lake.schema_rejects.read(), "request_id", "element_no") == [
        (0, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("moves_made", [1, 4])
def test_bronze_consumers_process_events_exactly_once_across_ingest_restart(
    spark, lake, requests, moves_made
):
    station_board = StationBoard(spark, lake.stream_folder("stations"))
    inverted_payload = payload("T2", actual_arrival="2026-03-02T07:00:00Z")
    input_stream = requests.add(
        make_request_rows([payload("T1"), inverted_payload, {}])
    )

    def run_consumers():
        queries = start_load_stream(lake.bronze.stream(), lake), station_board.start(
            lake.bronze.stream()
        )
        for query in queries:
            query.awaitTermination()

    with stopping_at(files, "move", moves_made, after=True):
        start_ingest_stream(input_stream, lake).awaitTermination()
    run_consumers()
    start_ingest_stream(input_stream, lake).awaitTermination()
    run_consumers()

    assert (
        lake.schema_rejects.read().count() == lake.temporal_rejects.read().count() == 1
    )
    assert rows(station_board.read(), "reports") == [(1,)]


def test_stream_and_batch_loads_match_on_mixed_bronze_formats(spark, lake, requests):
    start_ingest_stream(
        requests.add(make_request_rows(payload("T1"))), lake
    ).awaitTermination()
    start_load_stream(lake.bronze.stream(), lake).awaitTermination()
    inverted_payload = payload("T8", actual_arrival="2026-03-02T07:00:00Z")
    write_event_file(lake, "T8", json.dumps(inverted_payload, indent=2))
    os.utime(
        write_event_file(lake, "T9", json.dumps(payload("T9"), indent=2)),
        (10**9, 10**9),
    )
    start_load_stream(lake.bronze.stream(), lake).awaitTermination()

    batch_lake = Lake.sandbox(spark)
    batch_lake.bronze = lake.bronze
    run_full_load(batch_lake)
    for loaded_lake in (lake, batch_lake):
        assert rows(loaded_lake.silver.read(), "trip_id") == [("T1",), ("T9",)]
        assert rows(
            loaded_lake.temporal_rejects.read(), "trip_id", "day(ingest_date)"
        ) == [("T8", 1)]


@pytest.mark.parametrize(
    "view_class", [LivePunctuality, DelayAlerts, OverdueTrips, ReportingSessions]
)
def test_incremental_update_reads_and_writes_only_affected_partition(
    spark, tmp_path, view_class
):
    is_request_view = view_class is LivePunctuality
    source = FileStreamSource(
        spark,
        tmp_path,
        schema.REQUEST_SCHEMA if is_request_view else schema.BRONZE_EVENT_SCHEMA,
    )
    view = view_class(spark, str(tmp_path))

    def process_batch(*trip_ids, **overrides):
        records = [
            (payload if is_request_view else event)(trip_id, **overrides)
            for trip_id in trip_ids
        ]
        view.start(
            source.add(make_request_rows(records) if is_request_view else records)
        ).awaitTermination()
        return set(tmp_path.rglob("part=*/*.parquet"))

    existing_files = process_batch(*(f"T{n}" for n in range(2000)))
    target_rows = spark.read.parquet(*map(str, existing_files)).filter("trip_id = 'T7'")
    (target_partition,) = {
        Path(uri).parent.name for (uri,) in rows(target_rows, "_metadata.file_path")
    }
    for path in existing_files:
        if path.parent.name != target_partition:
            path.write_text("Made unreadable for the test.")

    new_files = (
        process_batch("T7", event_timestamp="2026-03-02T18:00:00Z") - existing_files
    )
    assert {path.parent.name for path in new_files} == {target_partition}
    assert set(rows(spark.read.parquet(*map(str, new_files)), "trip_id")) == {("T7",)}


def test_view_raises_table_not_ready_before_first_batch(spark, tmp_path):
    with pytest.raises(TableNotReady):
        StationBoard(spark, str(tmp_path)).read()


def test_live_counts_retract_superseded_status(spark, tmp_path, requests):
    view = LivePunctuality(spark, str(tmp_path))
    on_time_payload = payload(
        operator="South", event_timestamp="2026-03-03", actual_arrival=None
    )

    assert requests.show(view, make_request_rows(payload(operator="North"))) == [
        ("North", 1, 1, 0, 0)
    ]
    assert requests.show(view, make_request_rows(on_time_payload, "{bad")) == [
        ("South", 1, 0, 1, 0)
    ]
    assert requests.show(view, make_request_rows(payload(operator="North"))) == [
        ("South", 1, 0, 1, 0)
    ]


def test_alert_is_published_only_on_change(spark, tmp_path, events):
    view = DelayAlerts(spark, str(tmp_path))
    raised_at = at("10:41:05")
    events.show(view, [event()])
    events.show(view, [event()])
    on_time_event = event(event_timestamp=at("11:00"), actual_arrival=at("10:30"))

    assert events.show(view, [on_time_event]) == [("T1", 5, raised_at, raised_at, True)]
    published_changes = spark.read.parquet(f"{tmp_path}/version=*/changed/part=*")
    assert rows(published_changes, "_version", "cleared") == [(0, False), (2, True)]


def test_late_event_merges_two_sessions(spark, tmp_path, events):
    view = ReportingSessions(spark, str(tmp_path))
    initial_events = [
        event(event_timestamp=at("10:00")),
        event(event_timestamp=at("11:00")),
    ]
    assert len(events.show(view, initial_events)) == 2
    merged_sessions = events.show(view, [event(event_timestamp=at("10:30"))])
    assert merged_sessions == [("T1", at("10:00"), at("11:00"), 3)]


def test_inactive_trip_is_overdue_until_late_arrival_event(spark, tmp_path, events):
    view = OverdueTrips(spark, str(tmp_path))
    last_seen_at = at("11:30")
    assert (
        events.show(
            view, [event(destination_station_id="S9", ingested_at=last_seen_at)]
        )
        == []
    )
    other_trip_event = event("T2", actual_departure=None, ingested_at=at("11:30:01"))
    assert events.show(view, [other_trip_event]) == [
        ("T1", at("08:03"), at("10:30"), last_seen_at)
    ]
    assert events.show(view, [event(destination_station_id="S1")]) == []


def test_changelog_compacts_only_frequently_updated_partitions(spark, tmp_path):
    changelog = Changelog(spark, str(tmp_path), ["key"], parts=64, fold_after=2)
    for version, key in [(0, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "a"), (4, "a")]:
        changelog.publish(
            spark.sql(f"SELECT '{key}' AS key, {version} AS value"), version
        )

    assert rows(changelog.read(2)) == [("a", 2), ("b", 1)]
    assert rows(changelog.read(4)) == [("a", 4), ("b", 1)]
    input_dirs = {
        "/".join(path.split("/")[-4:-2]) for path in changelog.read(4).inputFiles()
    }
    assert input_dirs == {"version=1/changed", "version=3/folded", "version=4/changed"}
    assert [path.name for path in tmp_path.glob("_retired/*/*")] == ["version=3"]
