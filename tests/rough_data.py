"""Generate a small snapshot of dirty, edge-case data that still conforms to the schemas.

All data, including the corrupted text, is synthetic. Values are drawn from short lists so that
ties, boundary values, duplicates and nulls are common. The data is also skewed: one trip and one
station account for about a third of the rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.builders import write_snapshot
from triplake.schema import EVENT_FIELDS, TIME_FIELDS

START = datetime(2026, 3, 7, 21, tzinfo=UTC)
STATIONS = ["hub"] * 4 + ["01", "1", "A", "a", "é", "𝒳", "Ａ", "unlisted"]
OPERATORS = ["North"] * 5 + ["north", "North ", "", None, "O'Drummel Link", "Žeta"]
STATION_NAMES = [
    "Hub",
    "hub",
    " Hub ",
    "Twin",
    "One",
    'line\nbreak\u2028"quoted"',
    "",
    "\u00a0",
    None,
]
TRIP_IDS = ["a/b", "x=1", "100%", "it's", " padded ", "", "𝒳", "Ａ"] + [
    f"T{n}" for n in range(392)
]
INVALID_TIMESTAMPS = [
    None,
    None,
    "",
    " ",
    "n/a",
    "10:30",
    "2026-03",
    "2026-02-30T00:00:00Z",
    "2026-3-8",
]
DELAYS = [
    None,
    -3.5,
    -0.01,
    0.0,
    0.01,
    4.99,
    5.0,
    5.02,
    10.0,
    15.0,
    15.02,
    30.0,
    30.02,
    60.0,
    61.5,
]
ERRORS = [
    None,
    {"type": "null"},
    {"type": None, "loc": []},
    {"type": "blank", "loc": ["a", "b"]},
]
JITTER_MICROS = [0] * 6 + [1, -1, 900_000, 1_000_000, 61_000_000]
BAD_VALUES = [
    None,
    12,
    -1,
    1.5,
    88.0,
    "7",
    "-3",
    " ",
    "\tT1\u2003",
    True,
    [],
    {"a": 1},
    1772917200,
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def minutes(self, low, high):
        minutes = 5 * self.randint(low // 5, high // 5)
        return timedelta(minutes=minutes, microseconds=self.choice(JITTER_MICROS))

    def moment(self):
        days = self.choice([0] * 12 + [1, 2, 3, 7, 14, 29])
        return START + timedelta(days=days) + self.minutes(0, 300)

    def spell(self, timestamp):
        if self.random() < 0.08:
            return self.choice(INVALID_TIMESTAMPS)
        offset = timezone(timedelta(minutes=self.choice([0, 60, -210, 1200])))
        return self.choice(
            [
                timestamp.astimezone(offset).isoformat(),
                timestamp.astimezone(offset).isoformat(" ", "minutes"),
                timestamp.replace(tzinfo=None).isoformat(),
                timestamp.strftime(self.choice(["%Y-%m-%dT%H:%MZ", "%Y-%m-%d %H:%M"])),
                timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f999Z"),
            ]
        )

    def typed_event(self, trip_id):
        departure = self.moment()
        arrival = departure + self.minutes(-5, 40)
        return {
            "trip_id": trip_id,
            "current_station_id": self.choice(STATIONS),
            "event_timestamp": self.moment(),
            "event_id": self.choice([None, "", "e1", "e2", f"e{self.randrange(400)}"]),
            "train_number": self.choice(["IC 1", "IC 1", "R 2", None]),
            "operator": self.choice(OPERATORS),
            "origin_station_id": self.maybe(self.choice(STATIONS)),
            "destination_station_id": self.maybe(self.choice([*STATIONS, "terminus"])),
            "current_station_name": self.choice(STATION_NAMES),
            "scheduled_departure": departure,
            "actual_departure": departure + self.minutes(0, 10),
            "scheduled_arrival": arrival,
            "actual_arrival": arrival + self.minutes(0, 35),
            "passengers_count": self.choice([None, 0, 7, 120, 5000, 5001, 2**32 - 1]),
            "platform": self.choice(["1", "", None]),
        }

    def raw_events(self, count):
        """Generate events with string timestamps, including exact and near duplicates."""
        typed_events = []
        for _ in range(count):
            new_event = self.typed_event(
                self.choice(["T1", *self.sample(TRIP_IDS[:120], 2)])
            )
            if typed_events and self.random() < 0.3:
                changed_field = self.choice(EVENT_FIELDS)
                new_event = self.choice(typed_events) | {
                    changed_field: new_event[changed_field]
                }
            typed_events.append(new_event)
        raw = [
            event | {name: self.spell(event[name]) for name in TIME_FIELDS}
            for event in typed_events
        ]
        return raw + self.choices(raw, k=count // 5)

    def stored_trip(self, trip_id):
        event = self.typed_event(trip_id)
        return (
            event
            | {name: self.maybe(event[name]) for name in TIME_FIELDS}
            | {
                "delay_minutes": self.choice(DELAYS),
                "is_delayed": self.choice([True, False, None]),
                "delay_status": self.choice(
                    ["DELAYED"] * 4 + ["ON_TIME", "UNKNOWN", "delayed"]
                ),
                "trip_date": self.maybe(event["event_timestamp"].date()),
                "processed_at": self.moment(),
            }
        )

    def element(self, event):
        if self.random() < 0.06:
            return self.choice([None, 3, "ping", True, [], [event], json.dumps(event)])
        payload = {
            key: value for key, value in event.items() if value and self.random() < 0.97
        }
        if self.random() < 0.3:
            payload[self.choice([*EVENT_FIELDS, "Trip_Id", "remark", ""])] = (
                self.choice(BAD_VALUES)
            )
        return payload

    def body(self, events):
        elements = [
            self.element(event) for event in self.sample(events, self.randrange(9))
        ]
        value = elements[0] if len(elements) == 1 else elements
        text = json.dumps(value, indent=self.choice([None, 1]))
        text = text.replace(
            '{"trip_id"', self.choice(['{"trip_id"', '{"trip_id": 0, "trip_id"'])
        )
        return self.choice(
            [text] * 25 + [None, "", text[:-1], text + " x", text + text, "a=1"]
        )


def write_dirty_snapshot(snapshot_dir, seed):
    rng = _RandomDataGenerator(seed)
    source_events = rng.raw_events(300)
    station_names = {"hub": "Hub", "01": "Twin", "1": "Twin", "A": "One"}
    return write_snapshot(
        snapshot_dir,
        ingest_requests=[
            {
                "request_id": n,
                "received_at": rng.moment(),
                "body": rng.body(source_events),
            }
            for n in range(150)
        ],
        bronze_events=[
            event | {"ingested_at": rng.moment()} for event in rng.raw_events(500)
        ],
        silver_trips=[
            rng.stored_trip(trip_id) for trip_id in rng.sample(TRIP_IDS, 280)
        ],
        schema_rejects=[
            {
                "reject_id": n,
                "rejected_at": rng.moment(),
                "rejected_at_stage": "ingestion_schema_validation",
                "reason_code": rng.choice(
                    ["SCHEMA_VALIDATION_FAILED", "MALFORMED_PAYLOAD"]
                ),
                "errors": rng.maybe(rng.choices(ERRORS, k=rng.randrange(4))),
                "reasons_human": [],
                "original_payload": json.dumps(rng.element(event)),
            }
            for n, event in enumerate(source_events)
        ],
        temporal_rejects=[
            event
            | {"reason_code": "TEMPORAL_LOGIC_VIOLATION", "reason_human": "inverted"}
            for event in rng.raw_events(200)
        ],
        trip_lookups=[
            {
                "lookup_id": n,
                "requested_at": rng.moment(),
                "trip_id": rng.choice(["T1", "t1", "T1%", trip_id]),
            }
            for n, trip_id in enumerate(TRIP_IDS[:150] * 2)
        ],
        stations=[
            {
                "station_id": station_id,
                "station_name": station_names.get(station_id, f"Halt {station_id}"),
                "lat": rng.uniform(-80, 80),
                "lon": rng.uniform(-180, 180),
            }
            for station_id in sorted({*STATIONS, "terminus", "island"} - {"unlisted"})
        ],
    )
