"""Boundary tests for the business rules, with hand-calculated expected values."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from tests.builders import at, bronze, event, make_inverted_event, rows, silver, trip
from triplake.functions import rules
from triplake.operators.events import (
    coherent_events,
    get_latest_events,
    parse_timestamps,
    to_silver,
)
from triplake.reports.punctuality import delay_bands, kpis, operators_by_volume

# (arrival delay in seconds, departure delay in seconds, expected minutes, expected status)
DELAY_CASES = [
    (660, 180, 11.0, "DELAYED"),
    (300, 600, 5.0, "ON_TIME"),
    (301, 0, 5.02, "DELAYED"),
    (-120, 0, -2.0, "ON_TIME"),
    (None, 180, 3.0, "ON_TIME"),
    (None, None, None, "UNKNOWN"),
    (900, 0, 15.0, "DELAYED"),
    (901, 0, 15.02, "DELAYED"),
    (1800, 0, 30.0, "DELAYED"),
    (1801, 0, 30.02, "DELAYED"),
]


def _add_delay(scheduled_time, seconds):
    return None if seconds is None else at(scheduled_time) + timedelta(seconds=seconds)


def test_delay_status_bands_and_kpis(spark):
    events = (
        event(
            f"T{n}",
            actual_arrival=_add_delay("10:30", arrival_delay),
            actual_departure=_add_delay("08:00", departure_delay),
        )
        for n, (arrival_delay, departure_delay, _, _) in enumerate(DELAY_CASES)
    )
    trips = to_silver(parse_timestamps(bronze(spark, *events)))

    assert rows(trips, "trip_id", "delay_minutes", "delay_status") == [
        (f"T{n}", minutes, status)
        for n, (_, _, minutes, status) in enumerate(DELAY_CASES)
    ]
    assert rows(kpis(trips)) == [(10, 6, 3, 1, 12.45, 30.02, 30.0)]
    assert rows(delay_bands(trips)) == list(zip(rules.BAND_LABELS, [3, 3, 2, 1, 1]))


def test_timestamps_are_floored_to_seconds_before_subtracting(spark):
    subsecond_event = event(
        scheduled_arrival=at("10:00:00.9"), actual_arrival=at("10:05:01.1")
    )
    assert rows(
        to_silver(parse_timestamps(bronze(spark, subsecond_event))), "delay_minutes"
    ) == [(5.02,)]


def test_delay_minutes_match_decimal_rounding(spark):
    delays = spark.range(-100_000, 100_000).selectExpr(
        "double(round(id::DECIMAL(12) / 60, 2)) AS expected",
        "timestamp_seconds(id) AS actual_arrival",
        "timestamp_seconds(0) AS scheduled_arrival",
        "NULL::TIMESTAMP AS actual_departure",
        "NULL::TIMESTAMP AS scheduled_departure",
    )
    assert delays.filter(rules.delay_minutes() != col("expected")).isEmpty()


def test_average_delay_rounds_half_away_from_zero(spark):
    delays = [("early", -1.0), ("early", -1.01), ("late", 1.0), ("late", 1.01)]
    trips = silver(spark, *(trip(delay=delay, operator=name) for name, delay in delays))
    avg_delays = rows(operators_by_volume(trips), "operator", "avg_delay_minutes")
    assert avg_delays == [("early", -1.01), ("late", 1.01)]


def test_inversion_reason_compares_instants_and_prioritizes_actual_times(spark):
    events = bronze(
        spark,
        event("1 equal", actual_arrival="2026-03-02T08:03:00Z"),
        event("2 half a pair", actual_departure="n/a", actual_arrival=at("07:00")),
        make_inverted_event("3 actual"),
        event("4 scheduled", scheduled_arrival="2026-03-02T10:00:00+03:00"),
        make_inverted_event("5 both", scheduled_arrival=at("07:00")),
    )
    reasons = rows(parse_timestamps(events).select("trip_id", rules.inversion_reason()))
    assert [reason for _, reason in reasons] == [
        None,
        None,
        "actual_arrival earlier than actual_departure",
        "scheduled_arrival earlier than scheduled_departure",
        "actual_arrival earlier than actual_departure",
    ]


def test_selects_latest_valid_event_without_merging_fields(spark):
    events = bronze(
        spark,
        event("newest", event_timestamp=at("11:00"), platform=None),
        event("newest", event_timestamp=at("10:00"), platform="old"),
        event("newest", event_timestamp=None, event_id="z", platform="timeless"),
        event("tie", event_id="b", platform="1"),
        event("tie", event_id="a", platform="2"),
        event("guarded", event_timestamp=at("10:00"), platform="sound"),
        make_inverted_event("guarded", event_timestamp=at("11:00")),
        make_inverted_event("never sound"),
    )
    assert rows(get_latest_events(coherent_events(events)), "trip_id", "platform") == [
        ("guarded", "sound"),
        ("newest", None),
        ("tie", "1"),
    ]


def test_trip_date_is_utc_event_date(spark):
    events = parse_timestamps(
        bronze(spark, event(event_timestamp="2026-03-02T00:41:05+02:00"))
    )
    assert rows(to_silver(events), "trip_date") == [(date(2026, 3, 1),)]
