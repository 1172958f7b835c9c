"""End-to-end CLI tests, from raw request body files to reports."""

import json
import os

import pytest

from tests.builders import at, payload, make_request_rows, rows, write_parquet
from triplake import schema
from triplake.cli import main
from triplake.reports.queries import layer_status_board


@pytest.fixture
def command(spark, lake, capsys):
    def run(name, *args, exit_code=0):
        location_args = ["--lake", lake.root, "--table", lake.silver.name]
        assert main([name, *location_args, *map(str, args)], spark) == exit_code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


@pytest.fixture
def bodies(tmp_path):
    bodies_dir = tmp_path / "bodies"
    bodies_dir.mkdir()
    payloads = [
        payload("late"),
        payload("no station", current_station_id=None),
        payload("swapped", actual_arrival="2026-03-02T07:00:00Z"),
    ]
    (bodies_dir / "batch.json").write_text(json.dumps(payloads, indent=2))
    os.utime(bodies_dir / "batch.json", (at("12:00").timestamp(),) * 2)
    return bodies_dir


def test_end_to_end_ingestion_reporting_and_recovery(command, bodies, tmp_path):
    command("report", "punctuality", exit_code=3)
    (metrics,) = command("run", bodies, "--format", "bodies")
    assert (metrics["total_trips"], metrics["delayed_trips"]) == (1, 1)
    (status,) = command("status")
    assert [
        status[key] for key in ("raw_events", "schema_rejected", "temporal_rejected")
    ] == [2, 1, 1]

    assert command("trip", "late")[0]["delay_minutes"] == 11
    command("trip", "swapped", exit_code=4)
    assert command("report", "delayed", "--min-delay", 11) == []
    command("report", "stations", "--limit", 201, exit_code=2)
    command("sql", "SELECT nothing", exit_code=5)

    stations_path = tmp_path / "stations.parquet"
    write_parquet(
        stations_path,
        schema.STATION_SCHEMA,
        [{"station_id": "S1", "station_name": "Marlow Halt"}],
    )
    command("replay", stations_path)
    assert command("load", "--incremental") == [{"loaded_dates": ["2026-03-02"]}]
    assert [change["trip_id"] for change in command("repair")] == ["swapped"]
    assert command("reclassify", "--threshold", 20) == [
        {"rewritten_dates": ["2026-03-02"]}
    ]
    assert command("gold") == [{"refreshed_dates": ["2026-03-02"]}]
    statement = "SELECT count(*) AS n FROM train_events WHERE delay_status = :status"
    assert command("sql", statement, "--params", '{"status": "ON_TIME"}') == [{"n": 3}]

    assert command("expire", "2026-03-03") == [{"rewritten_dates": ["2026-03-02"]}]
    change_types = {
        row["trip_id"]: row["change_type"] for row in command("withdraw", "2026-03-02")
    }
    assert change_types == {"late": "deleted", "no station": "deleted"}


def test_paths_are_configurable_and_ingestion_is_idempotent(command, lake, tmp_path):
    requests_path = tmp_path / "requests.parquet"
    custom_root = tmp_path / "it's elsewhere"
    write_parquet(
        requests_path, schema.REQUEST_SCHEMA, make_request_rows([payload(), 3])
    )
    for _ in range(2):
        (receipt,) = command(
            "ingest", requests_path, "--bronze", custom_root / "bronze"
        )
        assert (receipt["accepted"], receipt["rejected"]) == (1, 1)

    (totals,) = command(
        "load", "--bronze", custom_root / "bronze", "--silver", custom_root / "silver"
    )
    assert (totals["events_read"], totals["silver_rows"]) == (1, 1)
    assert (custom_root / "silver" / "trip_date=2026-03-02").is_dir()
    assert not lake.bronze.exists()


def test_streaming_loads_each_request_file_into_silver_once(
    spark, command, bodies, lake
):
    for trip_id in ("first", "second"):
        (bodies / f"{trip_id}.json").write_text(json.dumps(payload(trip_id)))
        command("stream-ingest", bodies, "--format", "bodies")
        command("stream-load")
    command("archive")
    assert lake.bronze.events().count() == lake.archive.read().count() == 4
    assert {alert["trip_id"] for alert in command("watch", "alerts")} == {
        "late",
        "first",
        "second",
    }
    assert len(command("watch", "alerts", "--only-query")) == 3
    command("watch", "reject-rate", exit_code=2)

    command("export", f"{lake.root}/snapshot")
    status_df = layer_status_board(spark, f"{lake.root}/snapshot")
    count_columns = "raw_events", "silver_rows", "schema_rejected", "temporal_rejected"
    assert rows(status_df, *count_columns) == [(4, 3, 1, 1)]


def test_named_query_writes_parquet_output(spark, rough_snapshot, tmp_path):
    output_path = str(tmp_path / "bands")
    assert (
        main(
            ["query", "delay_distribution", rough_snapshot, "--output", output_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5
