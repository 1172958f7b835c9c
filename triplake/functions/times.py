"""Timestamp parsing, formatting and truncation, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, weekday

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
# Common formats that Spark can cast directly: with seconds and an offset below 18 hours.
_TIMESTAMP_WITH_SECONDS_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_COMMON_ZONE_PATTERN = r"(?:Z|[+-](?:0\d|1[0-7]):\d\d)"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"

# Epoch values above this magnitude are milliseconds; smaller ones are seconds.
_EPOCH_MILLIS_THRESHOLD = 20_000_000_000


def parse_timestamp(text: str) -> Column:
    """Parse an ISO-8601 string into a timestamp; null if it is invalid.

    Accepts a valid date, alone or followed by `T` or a space, `hh:mm`, optional seconds with an
    optional fraction, and an optional offset. No offset means UTC. The format is validated first
    because a plain cast would also accept `2026-04` and parse `10:30` as a time on today's date.
    """
    # Five of these share one generated method, which the JVM only JIT-compiles if it is under 8 KB.
    wall_clock = rf"try_cast(regexp_replace({text}, r'Z|{_OFFSET_PATTERN}\z', '') AS TIMESTAMP_NTZ)"
    offset_text = f"regexp_extract({text} || '+00:00', r'{_OFFSET_PATTERN}', 0)"
    offset = f"CAST({offset_text} AS INTERVAL HOUR TO MINUTE)"
    since_epoch = f"{wall_clock} - TIMESTAMP_NTZ'1970-01-01' - {offset}"
    return expr(
        rf"""CASE WHEN {text} RLIKE r'{_TIMESTAMP_WITH_SECONDS_PATTERN}{_COMMON_ZONE_PATTERN}\z'
                  THEN try_cast({text} AS TIMESTAMP_LTZ)
                  WHEN {text} RLIKE r'{_TIMESTAMP_WITH_SECONDS_PATTERN}\z'
                  THEN try_cast({text} || 'Z' AS TIMESTAMP_LTZ)
                  WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}'
                  THEN timestamp_seconds(CAST({since_epoch} AS DECIMAL(18, 6))) END"""
    )


def parse_epoch(text: str) -> Column:
    """Parse a string of epoch seconds or milliseconds into a timestamp; null if it is too large."""
    number = f"try_cast({text} AS DECIMAL(24, 9))"
    micros_per_unit = (
        f"if(abs({number}) > {_EPOCH_MILLIS_THRESHOLD}, 1000, {MICROS_PER_SECOND})"
    )
    return expr(
        f"timestamp_micros(CAST(floor({number} * {micros_per_unit}) AS BIGINT))"
    )


def null_if_out_of_range(ts: str) -> Column:
    """Return the timestamp if it is in the formattable range (UTC years 1 to 9999), else null."""
    min_ts = "0001-01-01 00:00:00Z"
    max_ts = "9999-12-31 23:59:59.999999Z"
    return expr(f"if({ts} >= '{min_ts}' AND {ts} <= '{max_ts}', {ts}, NULL)")


def _format_utc_sql(ts: str) -> str:
    utc_ntz = (
        f"TIMESTAMP_NTZ'1970-01-01' + unix_micros({ts}) * INTERVAL '0.000001' SECOND"
    )
    return f"CAST({utc_ntz} AS STRING)"


def format_audit_timestamp(ts: str) -> Column:
    """Format a timestamp as a human-readable UTC string, such as `2026-02-09 06:15:00.25`."""
    return expr(_format_utc_sql(ts))


def format_iso_timestamp(ts: str) -> Column:
    """Format a timestamp as an ISO-8601 UTC string, such as `2026-02-09T06:15:00.25Z`."""
    return expr(f"replace({_format_utc_sql(ts)}, ' ', 'T') || 'Z'")


def period_index(ts: str, seconds: int) -> Column:
    """Return the index, from the epoch, of the timestamp's tumbling window of length `seconds`."""
    return expr(f"floor(unix_seconds({ts}) / {seconds})")


def period_start(ts: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window of length `seconds`."""
    return expr(f"timestamp_seconds(floor(unix_seconds({ts}) / {seconds}) * {seconds})")


def utc_date(ts: str) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return expr(f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {DAY}) AS INT))")


def utc_hour(ts: str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return expr(f"CAST(pmod(unix_seconds({ts}), {DAY}) div {HOUR} AS INT)")


def utc_weekday(ts: str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(ts)) + 1


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in seconds, flooring each to whole seconds first."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")
