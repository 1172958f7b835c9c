"""Test data builders. All trips, stations and operators are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from triplake import schema
from triplake.functions.times import utc_date

SNAPSHOT_SCHEMAS = {
    "ingest_requests": schema.REQUEST_SCHEMA,
    "bronze_events": schema.BRONZE_EVENT_SCHEMA,
    "silver_trips": schema.SILVER_SCHEMA,
    "schema_rejects": schema.SCHEMA_REJECT_SCHEMA,
    "temporal_rejects": schema.TEMPORAL_REJECT_SCHEMA,
    "trip_lookups": schema.LOOKUP_SCHEMA,
    "stations": schema.STATION_SCHEMA,
}
ABSENT = object()


def at(text):
    """Parse a UTC timestamp. Time-only values default to 2 March 2026."""
    iso_timestamp = text if "-" in text else f"2026-03-02T{text}"
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def payload(trip_id="T1", **changes):
    """Build a valid raw event payload for a trip that is 11 minutes late on 2 March 2026."""
    defaults = {
        "trip_id": trip_id,
        "current_station_id": "S1",
        "current_station_name": "Marlow Halt",
        "event_timestamp": "2026-03-02T11:41:05+01:00",
        "scheduled_departure": "2026-03-02T09:00:00+01:00",
        "actual_departure": "2026-03-02T09:03:00+01:00",
        "scheduled_arrival": "2026-03-02T11:30:00+01:00",
        "actual_arrival": "2026-03-02T11:41:00+01:00",
    }
    return {
        key: value for key, value in (defaults | changes).items() if value is not ABSENT
    }


def event(trip_id="T1", **changes):
    """Build a Bronze row. Time fields accept datetimes or strings."""
    fields = payload(trip_id, ingested_at=at("12:00")) | changes
    return {
        key: (
            value.isoformat()
            if key in schema.TIME_FIELDS and isinstance(value, date)
            else value
        )
        for key, value in fields.items()
    }


def make_inverted_event(trip_id="T1", **changes):
    return event(trip_id, actual_arrival=at("07:00"), **changes)


def trip(trip_id="T1", delay=0.0, **changes):
    """Build a Silver row with `is_delayed` and `delay_status` derived from `delay`."""
    is_delayed = None if delay is None else delay > 5
    return {
        "trip_id": trip_id,
        "current_station_id": "S1",
        "event_timestamp": at("10:00"),
        "delay_minutes": delay,
        "is_delayed": is_delayed,
        "delay_status": {True: "DELAYED", False: "ON_TIME", None: "UNKNOWN"}[
            is_delayed
        ],
        "trip_date": date(2026, 3, 2),
        "processed_at": at("23:00"),
    } | changes


def make_request_rows(*bodies, received_at=None, first_id=0):
    """Build one request row per body, serializing all but strings and None as JSON."""
    return [
        {
            "request_id": request_id,
            "received_at": received_at or at("12:00"),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for request_id, body in enumerate(bodies, first_id)
    ]


def make_arrow_table(spark_schema, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))


def make_dataframe(spark, spark_schema, records):
    return spark.createDataFrame(make_arrow_table(spark_schema, records), spark_schema)


def requests(spark, *bodies, **options):
    return make_dataframe(
        spark, schema.REQUEST_SCHEMA, make_request_rows(*bodies, **options)
    )


def bronze(spark, *events):
    events_df = make_dataframe(spark, schema.BRONZE_EVENT_SCHEMA, events)
    return events_df.withColumn("ingest_date", utc_date("ingested_at"))


def silver(spark, *trips):
    return make_dataframe(spark, schema.SILVER_SCHEMA, trips)


def write_parquet(path, spark_schema, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spark_schema, records), path)


def write_snapshot(snapshot_dir, **tables):
    """Write a snapshot with the given rows. Omitted tables are written empty."""
    for name, spark_schema in SNAPSHOT_SCHEMAS.items():
        write_parquet(
            Path(snapshot_dir, f"{name}.parquet"), spark_schema, tables.get(name, [])
        )
    return str(snapshot_dir)


def collect_as_dicts(df):
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    values = (tuple(record.values()) for record in collect_as_dicts(selected_df))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(location):
    """Return the data files under a local directory."""
    root_dir = Path(location.removeprefix("file:"))
    hidden_files = set(root_dir.glob("_*/**/part-*"))
    return set(root_dir.rglob("part-*")) - hidden_files


def write_event_file(lake, trip_partition, text, day="2026-03-01"):
    """Write a single-event file to Bronze, simulating an external writer."""
    partition_dir = Path(
        lake.bronze.location, f"ingest_date={day}", f"trip_id={trip_partition}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    path = partition_dir / f"{len(list(partition_dir.iterdir()))}.json"
    path.write_text(text)
    return path
