"""Tests that event expiry and ingest date retraction neither lose nor duplicate Bronze rows."""

import gzip
import json
from datetime import date
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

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
    write_snapshot,
)
from tests.faults import stopping_at
from triplake.plans import queries, retention
from triplake.plans.load import LoadSettings, load, run_full_load, scan_events
from triplake.plans.retention import expire_events, retract_ingest_date
from triplake.sources import files
from triplake.sources.folders import BronzeFolder
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder

SETTINGS = LoadSettings(processed_at=at("2026-04-01T00:00"))
TODAY = date(2026, 3, 2)
TOMORROW = date(2026, 3, 3)
LATER_INGESTION = {"ingested_at": at("2026-03-03T00:00")}


@pytest.mark.parametrize("moves_made", range(4))
def test_expires_old_events_unless_needed_for_full_load(spark, lake, moves_made):
    events = bronze(
        spark,
        *[event("copies", platform="either")] * 3,
        event("superseded", event_timestamp="2026-03-02 09:00+01:00", platform="goes"),
        event("superseded", platform="stays", **LATER_INGESTION),
        event("not superseded", platform="stays"),
        event(
            "not superseded", event_timestamp=None, platform="stays", **LATER_INGESTION
        ),
        make_inverted_event("never coherent", platform="goes"),
    )
    lake.bronze.write(events, "first")
    write_event_file(
        lake, "copies", json.dumps(payload("copies", platform="either"), indent=2)
    )
    original_rows = rows(lake.bronze.events().drop("ingested_at"))
    recent_files = list_data_files(f"{lake.bronze.location}/ingest_date={TOMORROW}")

    with stopping_at(files, "move", moves_made + 1):
        expire_events(lake, TOMORROW)
    assert expire_events(lake, TOMORROW) == set()

    assert rows(lake.bronze.events(), "platform") == [("either",)] + [("stays",)] * 3
    assert (
        rows(lake.bronze.events().union(lake.expired.events()).drop("ingested_at"))
        == original_rows
    )
    assert (
        list_data_files(f"{lake.bronze.location}/ingest_date={TOMORROW}")
        == recent_files
    )
    full_history_lake = Lake.sandbox(spark)
    load(events, full_history_lake, SETTINGS)
    run_full_load(lake, SETTINGS)
    assert rows(lake.silver.read()) == rows(full_history_lake.silver.read())


@pytest.mark.parametrize("stop", [None, "in Silver", "before Bronze"])
def test_retraction_rolls_back_ingest_date_in_silver(spark, stop):
    baseline = silver(
        spark, trip("restored", trip_date=date(2026, 2, 1)), trip("bystander")
    )
    bad_events = [event(name) for name in ("restored", "resent", "replaced")]
    bad_events += [
        event("deleted", event_timestamp="2026-03-09"),
        make_inverted_event("bystander"),
    ]
    good_events = [
        event("resent", **LATER_INGESTION),
        event("replaced", event_timestamp="2026-03-01", **LATER_INGESTION),
    ]
    lake, expected_lake = (Lake.sandbox(spark, baseline) for _ in range(2))
    lake.bronze.write(bronze(spark, *bad_events, *good_events), "first")
    run_full_load(lake, SETTINGS)
    load(bronze(spark, *good_events), expected_lake, SETTINGS)

    if stop:
        with stopping_at(
            *((files, "move", 2) if stop == "in Silver" else (lake.withdrawn, "add"))
        ):
            retract_ingest_date(lake, TODAY, baseline, SETTINGS)
    changes = rows(
        retract_ingest_date(lake, TODAY, baseline, SETTINGS), "trip_id", "change_type"
    )
    assert stop or changes == [
        (name, name) for name in ("deleted", "replaced", "restored")
    ]
    assert retract_ingest_date(lake, TODAY, baseline, SETTINGS).isEmpty()

    assert rows(lake.silver.read()) == rows(expected_lake.silver.read())
    assert rows(lake.withdrawn.events()) == rows(bronze(spark, *bad_events))
    assert run_full_load(lake, SETTINGS).events_read == len(good_events)
    assert lake.temporal_rejects.read().isEmpty()


def _read_gzipped_events(folder):
    """Read all events in a folder. Every data file must be gzipped JSON Lines."""
    contents = (
        gzip.decompress(path.read_bytes()) for path in list_data_files(folder.location)
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_expiry_compresses_output_and_preserves_raw_timestamps(spark, lake):
    timestamps = [f"2026-03-02 09:{minute:02}+01:00" for minute in range(60)]
    lake.bronze.write(
        bronze(spark, *(event(event_timestamp=ts) for ts in timestamps)), "first"
    )

    assert expire_events(lake, TOMORROW) == {TODAY.isoformat()}
    assert (
        sorted(row["event_timestamp"] for row in _read_gzipped_events(lake.expired))
        == timestamps[:-1]
    )
    assert [
        row["event_timestamp"] for row in _read_gzipped_events(lake.bronze)
    ] == timestamps[-1:]


def _spy_on(target, method_name):
    return mock.patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def test_expired_and_retained_events_are_written_in_one_pass(spark, lake):
    lake.bronze.write(bronze(spark, event(event_id="a"), event(event_id="b")), "first")

    with _spy_on(DataFrameWriter, "json") as write_spy, _spy_on(
        ScratchFolder, "keep"
    ) as checkpoint_spy:
        expire_events(lake, TOMORROW)

    assert write_spy.call_count == 1
    assert (
        sum(
            "event_id" in call.args[1].columns for call in checkpoint_spy.call_args_list
        )
        == 1
    )
    assert rows(lake.bronze.read("retained"), "event_id") == [("b",)]
    assert rows(lake.expired.events(), "event_id") == [("a",)]


def test_expiry_does_not_rewrite_unchanged_partitions(spark, lake):
    retained_event = event("settled", ingested_at=at("2026-03-01T12:00"))
    lake.bronze.write(
        bronze(spark, retained_event, event(), event(**LATER_INGESTION)), "first"
    )
    unchanged_files = {
        path
        for path in list_data_files(lake.bronze.location)
        if str(TODAY) not in str(path)
    }

    with _spy_on(BronzeFolder, "draft") as draft_spy:
        assert expire_events(lake, TOMORROW) == {TODAY.isoformat()}
        assert expire_events(lake, TOMORROW) == set()
        assert expire_events(lake, date(2026, 1, 1)) == set()

    assert draft_spy.call_count == 1
    assert list_data_files(lake.bronze.location) == unchanged_files
    assert rows(lake.expired.events(), "trip_id", "ingest_date") == [("T1", TODAY)]


@pytest.mark.parametrize(
    "archive", ["beside Bronze", "on another file system", "on another mount"]
)
def test_edge_case_events_expire_consistently_across_archive_locations(
    spark, tmp_path, archive
):
    session = spark.newSession()
    mount_table = uuid4().hex
    for mount in ("hot", "cold"):
        (tmp_path / mount).mkdir()
        session.conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./{mount}",
            (tmp_path / mount).as_uri(),
        )
    root = (
        f"viewfs://{mount_table}/hot"
        if archive == "on another mount"
        else f"{tmp_path}/hot"
    )
    archive_path = (
        None if archive == "beside Bronze" else f"viewfs://{mount_table}/cold/expired"
    )
    lake = Lake(session, root, expired=archive_path)
    old_events = [
        event(None),
        event(""),
        event("timeless", event_timestamp=None),
        make_inverted_event(),
    ] * 2
    events = bronze(
        session, *old_events, event("undated"), event("undated", ingested_at=None)
    )
    lake.bronze.write(events, "first")
    original_rows = rows(lake.bronze.events())

    with stopping_at(lake.bronze, "replace_days", after=True):
        expire_events(lake, TOMORROW)
    assert rows(lake.bronze.events()) == original_rows
    assert expire_events(lake, TOMORROW) == {TODAY.isoformat()}

    assert rows(lake.bronze.read("retained"), "trip_id") == [
        (None,),
        ("",),
        ("timeless",),
    ]
    assert rows(lake.bronze.events().union(lake.expired.events())) == original_rows
    assert list(tmp_path.rglob("_staging/*")) == []


def test_retraction_compresses_archive_and_aggregates_other_dates_before_shuffle(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lake = Lake.sandbox(session)
    lake.bronze.write(
        bronze(session, event(event_id="b"), event(event_id="a", **LATER_INGESTION)),
        "first",
    )
    run_full_load(lake, SETTINGS)

    with mock.patch.object(
        retention, "_corrections", wraps=retention._corrections
    ) as corrections_spy:
        changes = retract_ingest_date(lake, TODAY, silver(session), SETTINGS)
    assert rows(changes, "old_event_id", "new_event_id") == [("b", "a")]

    corrections_spy.call_args.args[1].explain()
    plan_above_scan, scan_node, _ = capsys.readouterr().out.partition("FileScan text")
    assert scan_node and "partial_max" in plan_above_scan.rpartition("Exchange")[2]
    assert [row["event_id"] for row in _read_gzipped_events(lake.withdrawn)] == ["b"]


def test_retraction_after_load_rereads_only_retracted_partition(spark, tmp_path):
    events = [event(event_id="b"), event(event_id="a", **LATER_INGESTION)]
    snapshot = write_snapshot(tmp_path, bronze_events=events)

    with _spy_on(BronzeFolder, "_texts") as read_spy:
        changes = queries.ingest_day_retraction(spark, snapshot, TODAY)

    assert rows(changes, "old_event_id", "new_event_id") == [("b", "a")]
    dir_names = [
        path.rpartition("/")[2]
        for call in read_spy.call_args_list
        for path in call.args[1]
    ]
    assert [name for name in dir_names if name != f"ingest_date={TODAY}"] == ["bronze"]


def test_shared_scan_does_not_change_load_or_retraction_results(spark):
    baseline = silver(spark, *[trip("restored")] * 2, trip("bystander"), trip(None))
    events = bronze(
        spark,
        *[
            event(name)
            for name in ("restored", "deleted", "resent", "undated", "", None)
        ]
        * 2,
        *[
            make_inverted_event("bystander"),
            make_inverted_event("deleted", **LATER_INGESTION),
        ]
        * 2,
        *[event(name, **LATER_INGESTION) for name in ("resent", "unaffected", None)],
        event("undated", event_timestamp="2026-03-01", ingested_at=None),
        event("tied", platform="2"),
        event("tied", **LATER_INGESTION),
        event("overtaken", event_timestamp=None),
        event("overtaken", **LATER_INGESTION),
        event("blank"),
        {"trip_id": "blank", **LATER_INGESTION},
    )
    shared_scan_lake, reference_lake = (Lake.sandbox(spark, baseline) for _ in range(2))
    for lake in (shared_scan_lake, reference_lake):
        lake.bronze.write(events, "first")

    with ScratchFolder(spark) as scratch:
        scan = scan_events(shared_scan_lake.bronze.events(), scratch, suspect=TODAY)
        assert load(scan, shared_scan_lake, SETTINGS) == load(
            reference_lake.bronze.events(), reference_lake, SETTINGS
        )
        assert rows(shared_scan_lake.silver.read()) == rows(
            reference_lake.silver.read()
        )
        assert rows(shared_scan_lake.temporal_rejects.read().drop("location")) == rows(
            reference_lake.temporal_rejects.read().drop("location")
        )
        with pytest.raises(ValueError, match="not made for"):
            retract_ingest_date(shared_scan_lake, TOMORROW, baseline, SETTINGS, scan)
        changes = retract_ingest_date(shared_scan_lake, TODAY, baseline, SETTINGS, scan)

    assert rows(changes) == rows(
        retract_ingest_date(reference_lake, TODAY, baseline, SETTINGS)
    )
    assert dict(rows(changes, "trip_id", "change_type")) == {
        "restored": "restored",
        **dict.fromkeys(["deleted", ""], "deleted"),
        **dict.fromkeys(["undated", "tied", "blank"], "replaced"),
    }
    assert rows(shared_scan_lake.silver.read()) == rows(reference_lake.silver.read())
