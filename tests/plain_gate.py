"""Pure-Python reference for testing the Spark schema validation, applied one element at a time."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from triplake.schema import EVENT_FIELDS, TIME_FIELDS

INVALID_JSON = object()
_ID_FIELDS = ("trip_id", "current_station_id")
_REQUIRED_FIELDS = (*_ID_FIELDS, "event_timestamp")
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)


def _raise_invalid(text):
    raise ValueError(text)


def parse_json(text):
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_raise_invalid)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_body_elements(body):
    value = parse_json(body)
    return value if isinstance(value, list) else [value]


def _number(value):
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        return int(value)
    return value if type(value) in (int, Decimal) else _raise_invalid(value)


def _parse_timestamp(value):
    if isinstance(value, str) and _TIMESTAMP_PATTERN.fullmatch(value):
        timestamp = datetime.fromisoformat(value)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)
    epoch_time = _number(value)
    micros = epoch_time * (1000 if abs(epoch_time) > 2e10 else 1_000_000)
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=math.floor(micros))


def try_parse_timestamp(text):
    """Parse a stored timestamp string to UTC, returning None if it is missing or invalid."""
    try:
        return (
            _parse_timestamp(text)
            if text and _TIMESTAMP_PATTERN.fullmatch(text)
            else None
        )
    except ValueError:
        return None


def _count(value):
    number = int(value) if isinstance(value, bool) else _number(value)
    return (
        int(number)
        if 0 <= number < 2**63 and number == int(number)
        else _raise_invalid(value)
    )


def _validate_field(name, element):
    value = element.get(name, "ÖBB" if name == "operator" else None)
    if value is None:
        return _raise_invalid(name) if name in (*_REQUIRED_FIELDS, "operator") else None
    if name in TIME_FIELDS:
        return _parse_timestamp(value)
    if name == "passengers_count":
        return _count(value)
    if not isinstance(value, str):
        _raise_invalid(value)
    return (value.strip() or _raise_invalid(value)) if name in _ID_FIELDS else value


def validate_element(element):
    """Return (reason code, invalid fields, parsed event). The event is None if validation fails."""
    if not isinstance(element, dict):
        return "MALFORMED_PAYLOAD", None, None
    event, invalid_fields = {}, []
    for name in EVENT_FIELDS:
        try:
            event[name] = _validate_field(name, element)
        except (ValueError, OverflowError):
            invalid_fields.append(name)
    return (
        ("SCHEMA_VALIDATION_FAILED", invalid_fields, None)
        if invalid_fields
        else (None, None, event)
    )
