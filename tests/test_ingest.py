"""Tests for ingestion into Bronze and the dead-letter queue, and for dead-letter replay."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from tests import plain_gate
from tests.builders import (
    ABSENT,
    at,
    list_data_files,
    make_dataframe,
    payload,
    collect_as_dicts,
    requests,
    rows,
)
from tests.faults import stopping_at
from triplake import schema
from triplake.plans import queries
from triplake.plans.ingest import ingest, issue_receipts, explode_receipts
from triplake.plans.recovery import replay_schema_rejects
from triplake.sources import files
from triplake.sources.requests import read_requests
from triplake.sources.snapshot import Snapshot

MIXED_BATCH = [
    payload("T1"),
    payload("T2"),
    payload(current_station_id="   "),
    {"trip_id": "T3", "event_timestamp": "2026-03-02T10:00:00Z"},
    "no object",
]


@pytest.fixture(params=["rough", "sf0.001"])
def snapshot_dir(request, rough_snapshot, data_dir):
    return rough_snapshot if request.param == "rough" else str(data_dir / request.param)


def test_receipts_report_counts_and_locations_per_request(spark, lake):
    inverted = payload(actual_arrival="2026-03-02T07:00:00Z")
    requests_df = requests(
        spark, payload(), payload(current_station_id=None), inverted, MIXED_BATCH, []
    )
    ingest(requests_df, lake, "first")
    receipts = issue_receipts(requests_df, lake, "first")

    count_columns = (
        "received",
        "accepted",
        "rejected",
        "size(bronze_keys)",
        "size(dlq_keys)",
    )
    assert rows(receipts, "request_id", *count_columns) == [
        (0, 1, 1, 0, 1, 0),
        (1, 1, 0, 1, 0, 1),
        (2, 1, 1, 0, 1, 0),
        (3, 5, 2, 3, 2, 3),
        (4, 0, 0, 0, 0, 0),
    ]
    ((location,),) = rows(receipts.filter("request_id = 1"), "dlq_keys[0].location")
    assert location.startswith(
        "ingest_date=2026-03-02/reason=SCHEMA_VALIDATION_FAILED/batch_id="
    )


def test_receipt_locations_remain_valid_after_later_ingests(spark, lake):
    requests_df = requests(spark, MIXED_BATCH[::-1], [], None)
    ingest(requests_df, lake, "first")
    entries = rows(explode_receipts(issue_receipts(requests_df, lake, "first")))
    for batch_id in ("first", "second"):
        ingest(requests_df, lake, batch_id)
    assert rows(explode_receipts(issue_receipts(requests_df, lake, "first"))) == entries

    partition = "ingest_date=2026-03-02"
    malformed = f"{partition}/reason=MALFORMED_PAYLOAD"
    invalid = f"{partition}/reason=SCHEMA_VALIDATION_FAILED"
    assert [entry[:5] for entry in entries] == [
        (0, 0, "dlq_keys", 0, malformed),
        (0, 1, "dlq_keys", 1, invalid),
        (0, 2, "dlq_keys", 2, invalid),
        (0, 3, "bronze_keys", 0, partition),
        (0, 4, "bronze_keys", 1, partition),
        (1, None, None, None, None),
        (2, 0, "dlq_keys", 0, malformed),
    ]
    layers = {"bronze_keys": lake.bronze, "dlq_keys": lake.schema_rejects}
    for request_id, element_no, list_name, *_, location in entries:
        if location:
            lines = Path(layers[list_name].location, location).read_text().splitlines()
            stored_keys = [
                (row["request_id"], row["element_no"]) for row in map(json.loads, lines)
            ]
            assert stored_keys.count((request_id, element_no)) == 1


def test_bronze_is_utf8_json_with_explicit_nulls_partitioned_by_utc_date(spark, lake):
    ingest(
        requests(spark, payload(remark="dropped"), received_at=at("00:30")),
        lake,
        "first",
    )

    (path,) = list_data_files(lake.bronze.location)
    text = path.read_text(encoding="utf-8")
    assert "ingest_date=2026-03-02" in path.parts
    assert tuple(json.loads(text))[:15] == schema.EVENT_FIELDS
    assert (
        '"operator":"ÖBB"' in text
        and '"platform":null' in text
        and "remark" not in text
    )
    assert '"event_timestamp":"2026-03-02T10:41:05Z"' in text


def test_batch_retry_is_idempotent_and_preserves_other_batches(spark, lake):
    ingest(requests(spark, payload("earlier")), lake, "first")
    batch = requests(spark, MIXED_BATCH)
    with stopping_at(lake.schema_rejects, "add"):
        ingest(batch, lake, "second")
    ingest(batch, lake, "second")

    assert rows(lake.bronze.events(), "trip_id") == [("T1",), ("T2",), ("earlier",)]
    assert lake.schema_rejects.read().count() == 3


def test_non_file_source_requires_batch_id(spark, lake):
    with pytest.raises(ValueError, match="explicit batch id"):
        ingest(requests(spark, payload()), lake)


class InputDirectory:
    """A directory of request body files that share the same modification time."""

    def __init__(self, lake, folder):
        self.lake, self.folder = lake, folder

    def put(self, filename, trip_id):
        (self.folder / filename).write_text(json.dumps([payload(trip_id), trip_id]))
        os.utime(self.folder / filename, (at("12:00").timestamp(),) * 2)

    def ingest(self):
        """Ingest, assert one dead letter per trip, and return the concatenated Bronze trip IDs."""
        ingest(
            read_requests(self.lake.spark.read, str(self.folder), "bodies"), self.lake
        )
        trips = rows(self.lake.bronze.events(), "trip_id")
        assert (
            rows(self.lake.schema_rejects.read(), "trim('\"' FROM original_payload)")
            == trips
        )
        return "".join(trip_id for (trip_id,) in trips)


def test_ingest_appends_only_new_or_changed_files(lake, tmp_path):
    input_dir = InputDirectory(lake, tmp_path)
    input_dir.put("body.json", "A")
    assert input_dir.ingest() == "A"
    input_dir.put("body.json", "B")
    assert input_dir.ingest() == "AB"
    input_dir.put("other.json", "C")
    assert input_dir.ingest() == input_dir.ingest() == "ABC"


@pytest.mark.parametrize(
    ("step", "call_no"), [("create_json", 1), ("move", 2), ("move", 4)]
)
def test_file_added_between_failure_and_retry_creates_no_duplicates(
    lake, tmp_path, step, call_no
):
    input_dir = InputDirectory(lake, tmp_path)
    input_dir.put("first.json", "A")
    with stopping_at(files, step, call_no):
        input_dir.ingest()
    input_dir.put("second.json", "B")
    assert input_dir.ingest() == "AB"


def test_dead_letters_contain_every_rejected_element(spark, snapshot_dir):
    expected = {}
    for request in collect_as_dicts(Snapshot(spark, snapshot_dir).ingest.read()):
        for element_no, element in enumerate(
            plain_gate.parse_body_elements(request["body"])
        ):
            reason, failed_fields, _ = plain_gate.validate_element(element)
            if reason:
                day = request["received_at"].date()
                fields = failed_fields and ",".join(failed_fields)
                expected[request["request_id"], element_no] = (
                    day,
                    reason,
                    fields,
                    element,
                )

    dead_letters = collect_as_dicts(queries.ingest_dead_letters(spark, snapshot_dir))
    assert len(dead_letters) == len(expected) > 0
    for record in dead_letters:
        assert record["rejected_at_stage"] == "ingestion_schema_validation"
        assert all(
            name in record["reasons"]
            for name in (record["failed_fields"] or "").split(",")
        )
        assert expected[record["request_id"], record["element_no"]] == (
            record["ingest_date"],
            record["reason_code"],
            record["failed_fields"],
            plain_gate.parse_json(record["original_payload"]),
        )


def test_replay_matches_python_reference(spark, snapshot_dir):
    snapshot = Snapshot(spark, snapshot_dir)
    stations = rows(snapshot.stations.read(), "station_id", "station_name")
    expected = []
    for reject_id, text in rows(
        snapshot.schema_rejects.read(), "reject_id", "original_payload"
    ):
        element = plain_gate.parse_json(text)
        if isinstance(element, dict):
            raw_id = element.get("current_station_id")
            matches = [
                key
                for key, name in stations
                if name == element.get("current_station_name")
            ]
            if len(matches) == 1 and (
                raw_id is None or (isinstance(raw_id, str) and not raw_id.strip())
            ):
                element["current_station_id"] = matches[0]
        event = plain_gate.validate_element(element)[2] or {}
        expected.append(
            (reject_id, bool(event), *map(event.get, schema.EVENT_FIELDS[:3]))
        )

    assert rows(queries.schema_reject_replay(spark, snapshot_dir)) == expected


def test_replay_fills_only_unambiguous_station_ids_and_is_idempotent(spark, lake):
    station_names = {"S1": "Marlow Halt", "S2": "Twin", "S3": "Twin"}
    stations = make_dataframe(
        spark,
        schema.STATION_SCHEMA,
        (
            {"station_id": key, "station_name": name}
            for key, name in station_names.items()
        ),
    )
    invalid_payloads = [
        payload("absent", current_station_id=ABSENT),
        payload("blank", current_station_id="\u00a0"),
        payload("number", current_station_id=7),
        payload("ambiguous", current_station_id=None, current_station_name="Twin"),
        payload(
            "misspelt", current_station_id=None, current_station_name="marlow halt"
        ),
        payload("two flaws", current_station_id=None, passengers_count=-1),
    ]
    ingest(requests(spark, invalid_payloads), lake, "first")
    for _ in range(2):
        replay_schema_rejects(lake.schema_rejects.read(), stations, lake)

    assert rows(
        lake.bronze.events(), "trip_id", "current_station_id", "ingest_date"
    ) == [
        ("absent", "S1", date(2026, 3, 2)),
        ("blank", "S1", date(2026, 3, 2)),
    ]
    remaining = rows(lake.unrecovered.read(), "flatten(errors.loc)")
    assert remaining == [(["current_station_id"],)] * 3 + [(["passengers_count"],)]


def test_successive_replays_append_events_and_clear_recovered_rejects(spark, lake):
    def replay(trip_id_pattern, *known_names):
        station_rows = (
            {"station_id": name, "station_name": name} for name in known_names
        )
        dead_letters = lake.schema_rejects.read().filter(
            f"original_payload RLIKE '\"({trip_id_pattern})\"'"
        )
        replay_schema_rejects(
            dead_letters,
            make_dataframe(spark, schema.STATION_SCHEMA, station_rows),
            lake,
        )
        remaining = rows(
            lake.unrecovered.read(), "get_json_object(original_payload, '$.trip_id')"
        )
        return sum(rows(lake.bronze.events(), "trip_id"), ()), sum(remaining, ())

    station_name_by_trip = {"T1": "Old", "T2": "New", "T3": "Newest"}
    invalid_payloads = [
        payload(trip_id, current_station_id=None, current_station_name=name)
        for trip_id, name in station_name_by_trip.items()
    ]
    ingest(requests(spark, invalid_payloads), lake, "first")

    assert replay("T1|T2", "Old") == (("T1",), ("T2",))
    assert replay("T3", "Old") == (("T1",), ("T2", "T3"))
    with stopping_at(files, "move", call_no=2):
        replay("T1|T2", "Old", "New")
    assert replay("T1|T2", "Old", "New") == (("T1", "T2"), ("T3",))
    assert replay("T3", "Newest") == (("T1", "T2", "T3"), ())
