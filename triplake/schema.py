"""The event contract and explicit schemas for every layer. Schemas are never inferred."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT, BIGINT = IntegerType(), LongType()
DATE, TIMESTAMP = DateType(), TimestampType()


def record(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


class Kind(Enum):
    """The logical type of a contract field."""

    IDENTIFIER = "identifier"
    TEXT = "text"
    TIME = "time"
    COUNT = "count"


@dataclass(frozen=True)
class Field:
    """One field of a telemetry event. A field with a default may be absent, but never null."""

    name: str
    kind: Kind
    required: bool = False
    default: str | None = None

    @property
    def nullable(self) -> bool:
        return not self.required and self.default is None


# The 15 event fields, in Bronze column order.
EVENT_CONTRACT = (
    Field("trip_id", Kind.IDENTIFIER, required=True),
    Field("current_station_id", Kind.IDENTIFIER, required=True),
    Field("event_timestamp", Kind.TIME, required=True),
    Field("event_id", Kind.TEXT),
    Field("train_number", Kind.TEXT),
    Field("operator", Kind.TEXT, default="ÖBB"),
    Field("origin_station_id", Kind.TEXT),
    Field("destination_station_id", Kind.TEXT),
    Field("current_station_name", Kind.TEXT),
    Field("scheduled_departure", Kind.TIME),
    Field("actual_departure", Kind.TIME),
    Field("scheduled_arrival", Kind.TIME),
    Field("actual_arrival", Kind.TIME),
    Field("passengers_count", Kind.COUNT),
    Field("platform", Kind.TEXT),
)

EVENT_FIELDS = tuple(field.name for field in EVENT_CONTRACT)
TIME_FIELDS = tuple(field.name for field in EVENT_CONTRACT if field.kind is Kind.TIME)
JOURNEY_TIMES = tuple(name for name in TIME_FIELDS if name != "event_timestamp")

# Sort keys for selecting a trip's latest event. The remaining fields break ties, so the result
# never depends on row order.
RECENCY_ORDER = ("event_timestamp", "event_id") + tuple(
    name
    for name in EVENT_FIELDS
    if name not in ("trip_id", "event_timestamp", "event_id")
)


def _build_event_schema(time_type: DataType) -> StructType:
    types = {Kind.TIME: time_type, Kind.COUNT: BIGINT}
    return record(
        **{field.name: types.get(field.kind, STRING) for field in EVENT_CONTRACT}
    )


EVENT_SCHEMA = _build_event_schema(TIMESTAMP)
RAW_EVENT_SCHEMA = _build_event_schema(STRING)

REQUEST_SCHEMA = record(request_id=BIGINT, received_at=TIMESTAMP, body=STRING)
BRONZE_EVENT_SCHEMA = record(RAW_EVENT_SCHEMA, ingested_at=TIMESTAMP)
TEMPORAL_REJECT_SCHEMA = record(
    RAW_EVENT_SCHEMA, reason_code=STRING, reason_human=STRING
)

SCHEMA_REJECT_SCHEMA = record(
    reject_id=BIGINT,
    rejected_at=TIMESTAMP,
    rejected_at_stage=STRING,
    reason_code=STRING,
    errors=ArrayType(
        record(type=STRING, loc=ArrayType(STRING), msg=STRING, input=STRING)
    ),
    reasons_human=ArrayType(STRING),
    original_payload=STRING,
)

SILVER_SCHEMA = record(
    trip_id=STRING,
    train_number=STRING,
    operator=STRING,
    origin_station_id=STRING,
    destination_station_id=STRING,
    current_station_id=STRING,
    current_station_name=STRING,
    scheduled_departure=TIMESTAMP,
    actual_departure=TIMESTAMP,
    scheduled_arrival=TIMESTAMP,
    actual_arrival=TIMESTAMP,
    event_timestamp=TIMESTAMP,
    passengers_count=BIGINT,
    platform=STRING,
    delay_minutes=DOUBLE,
    is_delayed=BOOLEAN,
    delay_status=STRING,
    trip_date=DATE,
    processed_at=TIMESTAMP,
    event_id=STRING,
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)

DAILY_SUMMARY_SCHEMA = record(
    trip_date=DATE,
    operator=STRING,
    trips=BIGINT,
    delayed_trips=BIGINT,
    on_time_trips=BIGINT,
    unknown_trips=BIGINT,
    avg_delay_minutes=DOUBLE,
)

ARCHIVED_EVENT_SCHEMA = record(
    EVENT_SCHEMA,
    first_ingested_at=TIMESTAMP,
    last_ingested_at=TIMESTAMP,
    copies=BIGINT,
    first_ingest_date=DATE,
)

TRIP_SKETCH_SCHEMA = record(
    current_station_id=STRING, reports=BIGINT, trips=BinaryType(), ingest_date=DATE
)

# Array columns listing the storage locations of a request's accepted and rejected elements.
RECEIPT_ARRAY_COLUMNS = ("bronze_keys", "dlq_keys")
RECEIPT_SCHEMA = record(
    request_id=BIGINT,
    received=BIGINT,
    accepted=BIGINT,
    rejected=BIGINT,
    **dict.fromkeys(
        RECEIPT_ARRAY_COLUMNS, ArrayType(record(element_no=INT, location=STRING))
    ),
)

LOOKUP_SCHEMA = record(lookup_id=BIGINT, requested_at=TIMESTAMP, trip_id=STRING)
STATION_SCHEMA = record(station_id=STRING, station_name=STRING, lat=DOUBLE, lon=DOUBLE)
