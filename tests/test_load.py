"""Tests for Silver loads, including reruns and recovery from interrupted runs."""

import json
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    at,
    bronze,
    list_data_files,
    event,
    make_inverted_event,
    payload,
    rows,
    silver,
    trip,
    write_event_file,
)
from tests.faults import fail_first_task_attempt, stopping_at
from triplake.errors import TableNotReady
from triplake.operators.events import to_silver
from triplake.plans.gold import refresh_gold
from triplake.plans.load import (
    ControlTotals,
    LoadCounts,
    LoadSettings,
    load,
    run_full_load,
    load_new_dates,
    quarantine_incoherent_events,
    scan_events,
)
from triplake.schema import SILVER_SCHEMA
from triplake.sources import files
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder
from triplake.sources.silver import BatchSummary

SETTINGS = LoadSettings(processed_at=at("2026-04-01T00:00"))
DAY_1, DAY_2, DAY_3 = (date(2026, 3, day) for day in (1, 2, 3))


def test_full_load_creates_table_and_is_idempotent(spark, lake):
    on_time = event("T2", actual_arrival=at("10:30"))
    lake.bronze.write(
        bronze(
            spark,
            event(),
            event(),
            on_time,
            make_inverted_event(),
            make_inverted_event(),
        ),
        "first",
    )

    assert run_full_load(lake, SETTINGS) == ControlTotals(5, 2, 2, 2, 1)
    first_run_rows = rows(lake.silver.read())
    assert run_full_load(lake, SETTINGS) == ControlTotals(5, 2, 2, 2, 1)

    assert rows(lake.silver.read()) == first_run_rows
    assert lake.silver.read().schema == SILVER_SCHEMA
    columns = spark.catalog.listColumns(lake.silver.name)
    assert [column.name for column in columns if column.isPartition] == ["trip_date"]
    assert lake.temporal_rejects.read().count() == 2


@pytest.mark.parametrize("move_no", [1, 2])
def test_interrupted_quarantine_rerun_retires_replaced_files_without_duplicates(
    spark, lake, move_no
):
    events = bronze(spark, event(), make_inverted_event())
    quarantine = lake.temporal_rejects
    quarantine_incoherent_events(events, quarantine)
    (original_file,) = Path(quarantine.location).rglob("part-*.json")

    with stopping_at(files, "move", move_no):
        quarantine_incoherent_events(events, quarantine)
    quarantine_incoherent_events(events, quarantine)

    assert quarantine.read().count() == 1
    assert list(Path(quarantine.location, "_retired").rglob(original_file.name))


def test_task_retries_do_not_inflate_counts(spark, lake):
    events = bronze(spark, event(), event(), event("T2"), make_inverted_event())
    lake.bronze.write(fail_first_task_attempt(events), "first")
    assert load(fail_first_task_attempt(lake.bronze.events()), lake) == LoadCounts(
        4, 1, 2
    )


def test_trips_move_between_partitions_with_extreme_dates(spark, lake):
    date_by_timestamp = {
        "0001-01-01T00:00+01:00": "0000-12-31",
        "1582-10-10": "1582-10-10",
        "9999-12-31T23:00-02:00": "+10000-01-01",
        "2026-03-02": "2026-03-02",
    }
    for timestamp in date_by_timestamp:
        fixed_date_event = event(timestamp, event_timestamp=timestamp)
        load(
            bronze(spark, fixed_date_event, event("moving", event_timestamp=timestamp)),
            lake,
        )
        refresh_gold(lake)

    assert dict(
        rows(lake.silver.read(), "trip_id", "string(trip_date)")
    ) == date_by_timestamp | {"moving": "2026-03-02"}
    assert rows(lake.gold.read(), "sum(trips)") == [(5,)]


def test_delay_threshold_is_configurable(spark, lake):
    load(bronze(spark, event()), lake, LoadSettings(threshold=11))
    assert rows(lake.silver.read(), "delay_minutes", "delay_status") == [
        (11.0, "ON_TIME")
    ]
    assert not lake.temporal_rejects.exists()


@pytest.mark.parametrize("folder_exists", [False, True])
def test_missing_or_empty_bronze_creates_no_table(lake, folder_exists):
    if folder_exists:
        Path(lake.bronze.location, "ingest_date=2026-03-02").mkdir(parents=True)
    assert run_full_load(lake) == ControlTotals(0, 0, 0, 0, 0)
    assert not lake.silver.exists()


def test_multiline_json_files_are_read_alongside_json_lines(spark, lake):
    lake.bronze.write(bronze(spark, event("T1"), event("T2")).coalesce(1), "first")
    write_event_file(lake, "a_b", json.dumps(payload("a/b"), indent=2))
    write_event_file(lake, "x=1 100%", json.dumps(payload("x=1 100%"), indent=2))
    Path(lake.bronze.location, "loose.json").write_text(json.dumps(payload("loose")))

    assert rows(lake.bronze.events(), "trip_id", "ingest_date") == [
        ("T1", DAY_2),
        ("T2", DAY_2),
        ("a/b", DAY_1),
        ("loose", None),
        ("x=1 100%", DAY_1),
    ]
    assert load_new_dates(lake.bronze, lake) == ["2026-03-01", "2026-03-02", None]
    write_event_file(lake, "a_b", json.dumps(payload("a_b")))
    assert load_new_dates(lake.bronze, lake) == ["2026-03-01"]
    assert lake.silver.read().count() == 6


@pytest.mark.parametrize("dates_per_scan", [1, 2, 31])
def test_full_load_result_is_independent_of_dates_per_scan(spark, lake, dates_per_scan):
    latest_event = payload("T1", event_timestamp="2026-03-03T10:00:00Z", platform="9")
    write_event_file(lake, "T1", json.dumps(latest_event))
    repeated_events = bronze(
        spark, event("T1"), event("T2"), make_inverted_event(), make_inverted_event()
    )
    for day in (DAY_2, DAY_3):
        lake.bronze.write(repeated_events.withColumn("ingest_date", lit(day)), str(day))
    Path(lake.bronze.location, "loose.json").write_text(json.dumps(payload("loose")))

    with mock.patch.object(lake.bronze, "events", wraps=lake.bronze.events) as scan_spy:
        totals = run_full_load(lake, LoadSettings(dates_per_scan=dates_per_scan))

    assert max(len(call.args[0]) for call in scan_spy.call_args_list) <= dates_per_scan
    assert (totals.events_read, totals.temporal_rejected, totals.silver_rows) == (
        10,
        4,
        3,
    )
    assert rows(lake.silver.read().filter("platform = '9'"), "trip_id") == [("T1",)]
    assert (
        rows(lake.temporal_rejects.read(), "ingest_date")
        == [(DAY_2,)] * 2 + [(DAY_3,)] * 2
    )


def test_events_are_split_regardless_of_json_formatting(lake):
    compact = json.dumps(payload("}\n{"))
    multiline = json.dumps(payload("}\n{"), indent=0)
    write_event_file(
        lake,
        "T1",
        f"\n{compact}\r\n{multiline}\n\n  {compact}\n\t{multiline}\n{compact}\n",
    )
    assert rows(lake.bronze.events(), "trip_id") == [("}\n{",)] * 5


def test_corrupt_bronze_file_fails_the_load(lake):
    # Simulate a truncated file.
    write_event_file(lake, "T1", '{"trip_id": "T1", "current_st')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        run_full_load(lake)
    assert not lake.silver.exists()


def test_merge_moves_trips_and_rewrites_only_affected_partitions(spark):
    existing_trips = silver(
        spark,
        trip("untouched", trip_date=DAY_1),
        trip("neighbour", trip_date=DAY_2),
        trip(
            "set back",
            trip_date=DAY_3,
            event_timestamp=at("2026-03-03T10:00"),
            platform="1",
        ),
        trip("undated", trip_date=None, event_timestamp=None),
    )
    lake = Lake.sandbox(spark, existing_trips)
    unaffected_files = list_data_files(f"{lake.silver.location}/trip_date={DAY_1}")
    load(bronze(spark, event("set back"), event("undated"), event("new")), lake)

    assert rows(lake.silver.read_pinned(), "trip_id", "trip_date", "platform") == [
        ("neighbour", DAY_2, None),
        ("new", DAY_2, None),
        ("set back", DAY_2, None),
        ("undated", DAY_2, None),
        ("untouched", DAY_1, None),
    ]
    assert (
        list_data_files(f"{lake.silver.location}/trip_date={DAY_1}") == unaffected_files
    )
    assert files.list_folder(spark, f"{lake.silver.location}/_staging") == []


def test_merge_does_not_list_or_read_unaffected_partitions(spark):
    lake = Lake.sandbox(
        spark, silver(spark, trip("other", trip_date=DAY_1), trip(trip_date=DAY_3))
    )
    # Add an unexpected subdirectory and a corrupt file to the unaffected partition.
    invalid_dir = Path(lake.silver.location, f"trip_date={DAY_1}", "stray=1")
    invalid_dir.mkdir()
    (invalid_dir / "part-0.parquet").write_text("not Parquet")

    load(bronze(spark, event()), lake)
    assert rows(lake.silver.read_pinned([str(DAY_2), str(DAY_3)]), "trip_date") == [
        (DAY_2,)
    ]


@pytest.mark.parametrize("moves_made", [None, 0, 1, 2, 3, 4, 5])
def test_interrupted_merge_is_recovered_by_next_load(spark, moves_made):
    lake = Lake.sandbox(
        spark, silver(spark, trip("bystander"), trip("T1", trip_date=DAY_1))
    )
    events = bronze(spark, event("T1"))
    if moves_made is None:
        fault = stopping_at(files, "create_json", call_no=3)
    else:
        fault = stopping_at(files, "move", max(moves_made, 1), after=moves_made > 0)
    with fault:
        load(events, lake)
    if moves_made is not None:
        with pytest.raises(TableNotReady):
            lake.silver.read()
    assert rows(lake.silver.read_committed(), "trip_id") == [("T1",), ("bystander",)]

    load(events, lake)
    load(bronze(spark, event("later")), lake)
    assert rows(lake.silver.read(), "trip_id", "trip_date") == [
        ("T1", DAY_2),
        ("bystander", DAY_2),
        ("later", DAY_2),
    ]


def test_incremental_load_processes_each_date_once_and_ignores_stale_events(
    spark, lake
):
    next_day = at("2026-03-03T12:00")
    stale_event = event(
        event_timestamp=at("09:00"), platform="old", ingested_at=next_day
    )
    lake.bronze.write(
        bronze(spark, event(platform="new"), make_inverted_event(), stale_event),
        "first",
    )

    with stopping_at(lake.loaded_dates, "write"):
        load_new_dates(lake.bronze, lake, max_dates=1)
    assert load_new_dates(lake.bronze, lake, max_dates=1) == ["2026-03-02"]
    files_before = list_data_files(lake.silver.location)
    assert load_new_dates(lake.bronze, lake) == ["2026-03-03"]
    assert load_new_dates(lake.bronze, lake) == []

    assert rows(lake.silver.read(), "platform") == [("new",)]
    assert list_data_files(lake.silver.location) == files_before
    assert lake.temporal_rejects.read().count() == 1


def test_large_batch_is_scanned_once_to_find_affected_partitions(spark):
    existing_trips = silver(
        spark, trip("T0", trip_date=DAY_1), trip("bystander", trip_date=DAY_3)
    )
    lake = Lake.sandbox(spark, existing_trips)
    lake.bronze.write(bronze(spark, *(event(f"T{i}") for i in range(100))), "first")

    df_class = type(existing_trips)
    with mock.patch.object(
        df_class, "first", autospec=True, side_effect=df_class.first
    ) as first_spy:
        load_new_dates(lake.bronze, lake)

    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan()
        for call in first_spy.call_args_list
    ]
    # Among the scanned tables, only the incoming batch has a reason_human column.
    assert (
        sum(plan.collectLeaves().toString().count("reason_human") for plan in plans)
        == 1
    )
    assert rows(lake.silver.read().groupBy("trip_date").count()) == [
        (DAY_2, 100),
        (DAY_3, 1),
    ]


@pytest.mark.parametrize("other_trips", [0, 100])
def test_batch_summary_and_scan_find_same_partitions_for_edge_cases(spark, other_trips):
    existing_trips = [trip("moved", trip_date=DAY_1)] * 2 + [
        trip(None, trip_date=DAY_3)
    ]
    table = Lake.sandbox(spark, silver(spark, *existing_trips)).silver
    events = bronze(
        spark,
        *[event("moved"), event(None), event("", event_timestamp="unreadable")] * 2,
        event("far", event_timestamp="9999-12-31T23:00-02:00"),
        make_inverted_event(event_timestamp="2026-03-09"),
        *(event(f"other {i}") for i in range(other_trips)),
    )
    with ScratchFolder(spark) as scratch:
        assert scan_events(events.limit(0), scratch).trip_days == set()
        scan = scan_events(events, scratch)
        trips = to_silver(scan.condensed.filter("reason_human IS NULL"))
        days = table.days_concerned(
            trips, BatchSummary(scan.counts.unique_trips, scan.trip_days)
        )
        assert (
            days
            == table.days_concerned(trips)
            == {str(DAY_1), str(DAY_2), "+10000-01-01", None}
        )


def test_partition_is_reloaded_when_new_files_arrive(spark, lake):
    for batch_id in ("first", "second"):
        lake.bronze.write(
            bronze(spark, event(batch_id), make_inverted_event(batch_id)), batch_id
        )
        assert load_new_dates(lake.bronze, lake) == ["2026-03-02"]

    assert rows(lake.silver.read(), "trip_id") == [("first",), ("second",)]
    assert rows(lake.temporal_rejects.read(), "trip_id") == [("first",), ("second",)]


def test_events_with_null_ingest_time_are_loaded_last(spark, lake):
    lake.bronze.write(
        bronze(spark, event("dated"), event("undated", ingested_at=None)), "first"
    )
    assert load_new_dates(lake.bronze, lake) == ["2026-03-02", None]
    assert lake.silver.read().count() == 2


def test_large_batch_of_identical_rejects_is_fully_retained(spark, lake):
    reject_count = 30_001
    events = bronze(spark, make_inverted_event()).selectExpr(
        "*", f"explode(sequence(1, {reject_count}))"
    )
    assert load(events, lake).temporal_rejected == reject_count
    assert lake.temporal_rejects.read().count() == reject_count


def test_quarantine_is_readable_and_idempotent(spark, lake):
    assert (
        quarantine_incoherent_events(bronze(spark, event()), lake.temporal_rejects) == 0
    )
    assert not lake.temporal_rejects.exists()

    events = bronze(
        spark,
        event(),
        make_inverted_event(event_timestamp="2026-03-02T07:15:00.250+01:00"),
    )
    assert [
        quarantine_incoherent_events(events, lake.temporal_rejects) for _ in range(2)
    ] == [1, 1]
    rejects = lake.temporal_rejects.read()
    assert rows(rejects, "event_timestamp", "actual_arrival", "reason_code") == [
        ("2026-03-02 06:15:00.25", "2026-03-02 07:00:00", "TEMPORAL_LOGIC_VIOLATION")
    ]
