"""Tests for maintenance jobs: Gold refresh, reclassification, repair and compaction."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    at,
    bronze,
    list_data_files,
    event,
    make_dataframe,
    make_inverted_event,
    rows,
    silver,
    trip,
)
from tests.faults import stopping_at
from triplake.plans.gold import refresh_gold
from triplake.plans.load import load
from triplake.plans.maintenance import (
    compact_bronze,
    compact_temporal_rejects,
    reclassify,
)
from triplake.plans.recovery import repair_temporal_rejects
from triplake.reports.punctuality import build_daily_summary
from triplake.schema import TEMPORAL_REJECT_SCHEMA
from triplake.sources import files
from triplake.sources.lake import Lake


def test_gold_refresh_recomputes_only_changed_partitions_and_drops_empty_ones(spark):
    existing_trips = silver(
        spark, trip("stays", trip_date=date(2026, 2, 1)), trip("moves", trip_date=None)
    )
    lake = Lake.sandbox(spark, existing_trips)
    assert refresh_gold(lake) == {"2026-02-01", None}
    unaffected_files = list_data_files(f"{lake.gold.location}/trip_date=2026-02-01")

    load(bronze(spark, event("moves")), lake)
    with stopping_at(lake.summarized_dates, "write"):
        refresh_gold(lake)
    assert refresh_gold(lake) == {"2026-03-02", None}
    assert refresh_gold(lake) == set()

    assert rows(lake.gold.read()) == rows(build_daily_summary(lake.silver.read()))
    assert (
        list_data_files(f"{lake.gold.location}/trip_date=2026-02-01")
        == unaffected_files
    )


def test_reclassify_preserves_other_columns_and_recovers_from_interruption(spark):
    existing_trips = silver(
        spark,
        trip("boundary", 15.0, platform="3"),
        trip("late", 15.02, trip_date=None),
        trip("unknown", None),
    )
    lake = Lake.sandbox(spark, existing_trips)
    with stopping_at(files, "move", call_no=2):
        reclassify(lake.silver, 15)
    assert reclassify(lake.silver, 15) == set()
    assert rows(lake.silver.read(), "trip_id", "is_delayed", "delay_status") == [
        ("boundary", False, "ON_TIME"),
        ("late", True, "DELAYED"),
        ("unknown", None, "UNKNOWN"),
    ]

    assert reclassify(lake.silver, 5) == {"2026-03-02"}
    assert rows(lake.silver.read()) == rows(existing_trips)


def test_repair_upserts_only_strictly_newer_events_and_is_idempotent(spark):
    overrides = {"event_timestamp": at("10:00"), "event_id": "z"}
    lake = Lake.sandbox(
        spark, silver(spark, trip("tie"), trip("older", event_timestamp=None))
    )
    rejects = bronze(
        spark,
        *(
            make_inverted_event(trip_id, **overrides)
            for trip_id in ("tie", "older", "unknown")
        ),
    )

    changes = repair_temporal_rejects(rejects, lake)
    assert rows(changes, "trip_id", "change_type") == [
        ("older", "update"),
        ("unknown", "insert"),
    ]
    assert rows(
        lake.silver.read(), "trip_id", "actual_departure", "actual_arrival"
    ) == [
        ("older", at("07:00"), at("08:03")),
        ("tie", None, None),
        ("unknown", at("07:00"), at("08:03")),
    ]

    files_before = list_data_files(lake.silver.location)
    assert repair_temporal_rejects(rejects, lake).isEmpty()
    assert list_data_files(lake.silver.location) == files_before


def test_bronze_compaction_replaces_existing_archive(spark, lake):
    original = event(
        event_timestamp="2026-03-02T10:41:05Z", ingested_at=at("2026-03-01T09:00")
    )
    compact_bronze(bronze(spark, event()), lake.archive)
    compact_bronze(bronze(spark, event(), original), lake.archive)
    assert rows(lake.archive.read(), "first_ingest_date", "copies") == [
        (date(2026, 3, 1), 2)
    ]


def test_reject_compaction_fails_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        compact_temporal_rejects(
            make_dataframe(spark, TEMPORAL_REJECT_SCHEMA, [make_inverted_event()]),
            str(tmp_path),
        )
