"""Tests for serving Silver data: table readiness, refresh, SQL, lookups and layer status."""

import json
from datetime import date

import pytest

from tests.builders import (
    at,
    bronze,
    event,
    make_dataframe,
    payload,
    requests,
    rows,
    silver,
    trip,
    write_event_file,
)
from tests.faults import stopping_at
from triplake.errors import StatementFailed, TableNotReady
from triplake.plans.end_to_end import run_end_to_end
from triplake.plans.load import LoadSettings, load
from triplake.quality.trips import audit_trip_uniqueness
from triplake.reports import punctuality, queries
from triplake.reports.dashboard import get_layer_status, build_panels
from triplake.reports.lookup import find_trip, find_trips
from triplake.schema import LOOKUP_SCHEMA
from triplake.sources import files
from triplake.sources.lake import Lake
from triplake.sources.reader import SilverReader


def test_missing_table_raises_table_not_ready(spark, lake, tmp_path):
    with pytest.raises(TableNotReady):
        SilverReader(lake.silver).sql("SELECT 1")
    with pytest.raises(TableNotReady):
        run_end_to_end(lake, only_query=True)
    with pytest.raises(TableNotReady):
        queries.punctuality_kpis(spark, str(tmp_path))


def test_refresh_in_other_session_detects_new_changed_and_emptied_partitions(spark):
    lake = Lake.sandbox(
        spark, silver(spark, trip("moves", trip_date=date(2026, 3, 1)), trip("T1"))
    )
    reader_lake = Lake(
        spark.newSession(), lake.root, table=f"{lake.silver.name}_elsewhere"
    )
    reader = SilverReader(reader_lake.silver)
    assert reader.trips().count() == 2

    load(
        bronze(
            spark, event("T1"), event("moves", event_timestamp=at("2026-03-03T01:00"))
        ),
        lake,
    )
    assert rows(
        reader.trips(refresh=True), "trip_id", "trip_date", "delay_minutes"
    ) == [
        ("T1", date(2026, 3, 2), 11.0),
        ("moves", date(2026, 3, 3), 11.0),
    ]


def test_table_name_cannot_be_reused_for_another_location(spark, lake, tmp_path):
    lake.silver.prepare()
    with pytest.raises(ValueError, match="is stored in"):
        load(bronze(spark, event()), Lake(spark, str(tmp_path), table=lake.silver.name))
    assert lake.silver.read().isEmpty()


def test_upserts_into_externally_created_table_without_data_loss(spark, tmp_path):
    existing_trips = silver(
        spark, trip(trip_date=date(2026, 3, 1)), trip("T2", trip_date=date(2026, 2, 1))
    )
    existing_trips.write.partitionBy("trip_date").saveAsTable(
        "foreign", path=str(tmp_path / "silver")
    )
    lake = Lake(spark, str(tmp_path), table="foreign")
    load(bronze(spark, event("T2")), lake)
    assert rows(spark.table("foreign"), "trip_id", "day(trip_date)") == [
        ("T1", 1),
        ("T2", 2),
    ]


def test_sql_binds_parameters_and_raises_on_invalid_statements(spark):
    # Synthetic SQL injection payload.
    injection_payload = "x' OR '1'='1"
    lake = Lake.sandbox(spark, silver(spark, trip(injection_payload), trip("T1")))
    reader = SilverReader(lake.silver)

    statement = "SELECT trip_id FROM train_events WHERE trip_id = :wanted"
    assert rows(reader.sql(statement, {"wanted": injection_payload})) == [
        (injection_payload,)
    ]
    for invalid_statement in ("SELEC 1", "SELECT nothing FROM train_events", statement):
        with pytest.raises(StatementFailed):
            reader.sql(invalid_statement)


def test_find_trip_requires_exact_match(spark):
    trips = silver(spark, trip("T1"), trip("T%"), trip("t1"))
    assert rows(find_trip(trips, "T%"), "trip_id") == [("T%",)]
    assert find_trip(trips, "T1 ").isEmpty()


def test_lookups_deduplicate_trips_and_log_integrity_error(spark, caplog):
    trips = silver(spark, trip(platform="1"), trip(platform="2"))
    lookups = make_dataframe(
        spark, LOOKUP_SCHEMA, [{"lookup_id": n, "trip_id": "T1"} for n in range(3)]
    )

    assert rows(find_trip(trips, "T1"), "platform") == [("2",)]
    assert rows(find_trips(trips, lookups), "platform") == [("2",)] * 3
    assert caplog.text.count("integrity error") == 2


def test_uniqueness_audit_reports_duplicate_and_missing_trips(spark, caplog):
    trips_after = silver(spark, trip(), trip(), trip("T2"))
    trips_before = silver(spark, trip("lost"))
    audit = audit_trip_uniqueness(
        trips_after, trips_before, bronze(spark, event(), event())
    )
    assert rows(audit) == [
        ("T1", 2, 2, False),
        ("T2", 1, 0, False),
        ("lost", 0, 0, True),
    ]
    assert "integrity error: 1 trips have several rows, among them 'T1'" in caplog.text


@pytest.mark.parametrize(
    ("report", "limit"),
    [
        (punctuality.late_trips, 0),
        (punctuality.late_trips, 1001),
        (punctuality.stations_by_delay, 0),
        (punctuality.stations_by_delay, 201),
    ],
)
def test_rejects_out_of_range_limits(spark, report, limit):
    with pytest.raises(ValueError, match="limit must be"):
        report(silver(spark), limit=limit)


def test_station_with_null_average_sorts_last_and_shows_zero(spark):
    early_trip = trip(
        "T2", -2.0, current_station_id="S2", current_station_name="Early Halt"
    )
    assert rows(
        punctuality.build_station_chart(silver(spark, trip("T1", None), early_trip))
    ) == [
        (1, "S2", "Early Halt", -2.0),
        (2, "S1", "S1", 0.0),
    ]


def test_layer_status_reports_current_counts_without_raising(spark, lake):
    def collect_status():
        reject_stores = lake.schema_rejects, lake.temporal_rejects
        return rows(get_layer_status(lake.bronze, lake.silver, *reject_stores))

    assert collect_status() == [(0, False, None, None, 0, 0)]
    lake.silver.prepare()
    lake.bronze.write(bronze(spark), "empty")
    assert collect_status() == [(0, True, 0, None, 0, 0)]
    lake.silver.overwrite_days(silver(spark, trip()))
    lake.bronze.write(bronze(spark, event(), event()).coalesce(1), "first")
    assert collect_status() == [(2, True, 1, at("23:00"), 0, 0)]
    write_event_file(lake, "T2", json.dumps(payload("T2"), indent=2))
    assert collect_status() == [(3, True, 1, at("23:00"), 0, 0)]
    with stopping_at(files, "move", call_no=2):
        load(lake.bronze.events(), lake, LoadSettings(processed_at=at("23:30")))
    assert collect_status() == [(3, True, 2, at("23:30"), 0, 0)]


def test_dashboard_panels_read_consistent_snapshot(spark):
    lake = Lake.sandbox(
        spark, silver(spark, trip(delay=20.0, trip_date=date(2026, 3, 1)))
    )
    panels = build_panels(lake.silver)
    original_rows = rows(build_panels(lake.silver))
    load(bronze(spark, event(), event("newcomer", current_station_id="S2")), lake)

    assert rows(panels) == original_rows != rows(build_panels(lake.silver))


def test_failure_skips_downstream_stages_and_rerun_completes_them(spark, lake):
    request_batch = requests(
        spark, [payload("T1"), payload("T2", actual_arrival=None), {}]
    )
    with stopping_at(lake.schema_rejects, "add"):
        run_end_to_end(lake, request_batch, batch_id="first")
    assert not lake.silver.exists()

    expected_kpis = [(2, 1, 1, 0, 7.0, 11.0, 50.0)]
    assert rows(run_end_to_end(lake, request_batch, batch_id="first")) == expected_kpis
    assert rows(run_end_to_end(lake)) == expected_kpis
    assert rows(run_end_to_end(lake, only_query=True)) == expected_kpis
    assert lake.bronze.events().count() == 2


def test_kpis_are_zero_or_null_when_all_requests_are_invalid(spark, lake):
    kpis = run_end_to_end(lake, requests(spark, {}, "{bad"), batch_id="first")
    assert rows(kpis) == [(0, 0, 0, 0, None, None, None)]
