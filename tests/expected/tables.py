"""In-memory snapshot tables and row-level reference implementations of the business rules."""

import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests import plain_gate
from triplake.schema import EVENT_FIELDS, TIME_FIELDS

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


class SnapshotTables:
    def __init__(self, snapshot_dir):
        def read_table(name):
            rows = pq.read_table(f"{snapshot_dir}/{name}.parquet").to_pylist()
            return [SimpleNamespace(**row) for row in rows]

        self.requests = read_table("ingest_requests")
        self.lookups = read_table("trip_lookups")
        self.envelopes = read_table("schema_rejects")
        self.temporal_rejects = read_table("temporal_rejects")
        self.raw_events = read_table("bronze_events")
        self.trips = read_table("silver_trips")
        self.stations = {
            station.station_id: station for station in read_table("stations")
        }
        self.events = list(map(_parse_timestamps, self.raw_events))
        self.coherent = [event for event in self.events if not inversion(event)]


def _parse_timestamps(raw):
    timestamps = {
        name: plain_gate.try_parse_timestamp(getattr(raw, name)) for name in TIME_FIELDS
    }
    return SimpleNamespace(**vars(raw) | timestamps)


def group(rows, *keys):
    """Group rows by column names or a single key function and return (key, rows) pairs."""
    key_fn = keys[0] if callable(keys[0]) else attrgetter(*keys)
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups.items()


def known(rows, column):
    return [getattr(row, column) for row in rows if getattr(row, column) is not None]


def nulls_first_key(value):
    return (value is not None, value)


def rank(event):
    """Return a sort key that orders events chronologically and ties only for duplicates."""
    sort_columns = ("event_timestamp", "event_id", *EVENT_FIELDS)
    return tuple(nulls_first_key(getattr(event, name)) for name in sort_columns)


def deduplicate_by_timestamp(events):
    groups = group(
        (event for event in events if event.event_timestamp), "event_timestamp"
    )
    return sorted((max(tied_events, key=rank) for _, tied_events in groups), key=rank)


def inversion(event):
    for kind in ("actual", "scheduled"):
        departure, arrival = attrgetter(f"{kind}_departure", f"{kind}_arrival")(event)
        if departure and arrival and arrival < departure:
            return f"{kind}_arrival earlier than {kind}_departure"
    return None


def seconds_between(start, end):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    second = timedelta(seconds=1)
    return start and end and (end - epoch) // second - (start - epoch) // second


def delay_seconds(event):
    arr_delay = seconds_between(event.scheduled_arrival, event.actual_arrival)
    dep_delay = seconds_between(event.scheduled_departure, event.actual_departure)
    return dep_delay if arr_delay is None else arr_delay


def delay(event):
    return None if delay_seconds(event) is None else ratio(delay_seconds(event), 60)


def status(minutes):
    return "UNKNOWN" if minutes is None else "DELAYED" if minutes > 5 else "ON_TIME"


def date_of(timestamp):
    return timestamp and timestamp.date()


def ratio(numerator, denominator):
    """Divide and round to two decimal places, with ties rounded away from zero."""
    if not denominator:
        return None
    hundredths = Fraction(100 * numerator, denominator)
    return math.copysign(math.floor(abs(hundredths) + Fraction(1, 2)), hundredths) / 100


def filter_by_status(trips, delay_status):
    return [trip for trip in trips if trip.delay_status == delay_status]


def on_time_pct(trips):
    return ratio(100 * len(filter_by_status(trips, "ON_TIME")), len(trips))


def mean_delay(trips):
    delays = known(trips, "delay_minutes")
    return ratio(sum(Fraction(str(minutes)) for minutes in delays), len(delays))


def max_delay(trips):
    return max(known(trips, "delay_minutes"), default=None)


def percentile(values, percent):
    return sorted(values)[math.ceil(Fraction(percent * len(values), 100)) - 1]
