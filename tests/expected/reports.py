import math
from collections import Counter
from hashlib import sha256
from itertools import groupby, zip_longest
from statistics import fmean

from tests.expected.tables import (
    DAY,
    delay,
    group,
    known,
    mean_delay,
    on_time_pct,
    deduplicate_by_timestamp,
    percentile,
    rank,
    ratio,
    seconds_between,
    status,
    filter_by_status,
    max_delay,
)


def _rank_delayed_trips(trips, threshold=-math.inf):
    delayed = (
        t for t in trips if t.delay_minutes is not None and t.delay_minutes > threshold
    )
    return sorted(delayed, key=lambda trip: (-trip.delay_minutes, trip.trip_id))


def _count_total_and_delayed(trips):
    return len(trips), len(filter_by_status(trips, "DELAYED"))


def _punctuality_metrics(trips):
    return *_count_total_and_delayed(trips), on_time_pct(trips), mean_delay(trips)


def _trips_in_lookback(trips, day, min_days_ago, max_days_ago):
    days = {day - offset * DAY for offset in range(min_days_ago, max_days_ago + 1)}
    return [trip for trip in trips if trip.trip_date in days]


def _delay_band(minutes):
    return 5 if minutes is None else 1 + sum(minutes > limit for limit in (5, 15, 30))


def worst_delays(tables):
    for row_number, trip in enumerate(_rank_delayed_trips(tables.trips)[:10], 1):
        identifiers = (
            trip.trip_id,
            trip.train_number,
            trip.operator,
            trip.current_station_name,
        )
        yield row_number, *identifiers, trip.delay_minutes, trip.delay_status


def worst_delays_per_station(tables):
    for key, trips in group(
        _rank_delayed_trips(tables.trips, 5), "current_station_id", "trip_date"
    ):
        for row_number, trip in enumerate(trips[:3], 1):
            identifiers = trip.trip_id, trip.train_number, trip.operator
            yield *key, row_number, *identifiers, trip.delay_minutes, len(trips)


def operator_delay_ranking(tables):
    groups = group(tables.trips, "operator")
    rows = [
        (operator, mean_delay(trips), len(trips))
        for operator, trips in groups
        if operator is not None
    ]
    rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def punctuality_cube(tables):
    cells = {}
    for trip in tables.trips:
        week_start = trip.trip_date and trip.trip_date - trip.trip_date.weekday() * DAY
        dimensions = {4: trip.operator, 2: trip.current_station_id, 1: week_start}
        for grouping_id in range(8):
            key = (
                None if grouping_id & bit else value
                for bit, value in dimensions.items()
            )
            cells.setdefault((grouping_id, *key), []).append(trip)
    return [(*cell, *_punctuality_metrics(trips)) for cell, trips in cells.items()]


def departure_hour_profile(tables):
    def get_weekday_and_hour(trip):
        departure = trip.scheduled_departure
        return (departure.isoweekday(), departure.hour) if departure else (None, None)

    return [
        (*key, *_punctuality_metrics(trips))
        for key, trips in group(tables.trips, get_weekday_and_hour)
    ]


def threshold_sensitivity(tables):
    for operator, trips in group(tables.trips, "operator"):
        delays = known(trips, "delay_minutes")
        for threshold in range(61):
            n_on_time = sum(minutes <= threshold for minutes in delays)
            counts = len(delays) - n_on_time, n_on_time, len(trips) - len(delays)
            yield operator, threshold, *counts, ratio(100 * n_on_time, len(trips))


def refund_exposure(tables):
    def get_group_key(trip):
        bucket = {2: "2) 5-15 min", 3: "3) 15-30 min", 4: "4) 30+ min"}[
            _delay_band(trip.delay_minutes)
        ]
        return trip.operator, trip.trip_date and trip.trip_date.replace(day=1), bucket

    for key, trips in group(_rank_delayed_trips(tables.trips, 5), get_group_key):
        passenger_counts = known(trips, "passengers_count")
        passenger_minutes = sum(
            (trip.passengers_count or 0) * trip.delay_minutes for trip in trips
        )
        yield *key, len(trips), len(trips) - len(passenger_counts), sum(
            passenger_counts
        ), passenger_minutes


def delay_recovery_matrix(tables):
    cells = {}
    for trip in tables.trips:
        dep_delay = seconds_between(trip.scheduled_departure, trip.actual_departure)
        arr_delay = seconds_between(trip.scheduled_arrival, trip.actual_arrival)
        bands = _delay_band(dep_delay and dep_delay / 60), _delay_band(
            arr_delay and arr_delay / 60
        )
        cells.setdefault((trip.operator, *bands), []).append(
            None if 5 in bands else arr_delay - dep_delay
        )
    for cell, deltas in cells.items():
        yield *cell, len(deltas), None if None in deltas else fmean(deltas)


def punctuality_rolling_week(tables):
    for operator, trips in group(tables.trips, "operator"):
        for day in set(known(trips, "trip_date")):
            windows = (0, 0), (0, 6), (7, 13)
            today, week, prior_week = (
                _trips_in_lookback(trips, day, *window) for window in windows
            )
            weekly_metrics = len(week), on_time_pct(week), on_time_pct(prior_week)
            yield operator, day, len(today), on_time_pct(today), *weekly_metrics


def station_delay_anomalies(tables):
    for station, trips in group(tables.trips, "current_station_id"):
        for day in set(known(trips, "trip_date")):
            n_trips, n_delayed = _count_total_and_delayed(
                _trips_in_lookback(trips, day, 0, 0)
            )
            n_baseline, n_baseline_delayed = _count_total_and_delayed(
                _trips_in_lookback(trips, day, 1, 28)
            )
            z_score = None
            if 0 < n_baseline_delayed < n_baseline:
                rate = n_baseline_delayed / n_baseline
                z_score = (n_delayed - n_trips * rate) / math.sqrt(
                    n_trips * rate * (1 - rate)
                )
            yield station, day, n_trips, n_delayed, n_baseline, n_baseline_delayed, z_score


def chronic_delay_streaks(tables):
    for service, trips in group(
        filter_by_status(tables.trips, "DELAYED"), "operator", "train_number"
    ):
        days = set(known(trips, "trip_date"))
        for end_date in (day for day in days if day + DAY not in days):
            length = next(
                offset
                for offset in range(len(days) + 1)
                if end_date - offset * DAY not in days
            )
            streak = _trips_in_lookback(trips, end_date, 0, length)
            start_date = end_date - (length - 1) * DAY
            if length >= 3 and service[1] is not None:
                yield *service, start_date, end_date, length, len(streak), max_delay(
                    streak
                )


def delay_percentiles(tables):
    scopes = [("operator", *pair) for pair in group(tables.trips, "operator")]
    for scope, operator, trips in [*scopes, ("all", None, tables.trips)]:
        if delays := known(trips, "delay_minutes"):
            yield scope, operator, len(delays), *(
                percentile(delays, p) for p in (50, 90, 95, 99)
            )


def audit_sample(tables):
    for stratum, trips in group(tables.trips, "operator", "delay_status"):
        sample = sorted(
            trips, key=lambda t: sha256(f"audit-1:{t.trip_id}".encode()).digest()
        )[:20]
        for trip in sample:
            yield trip.trip_id, *stratum, trip.delay_minutes, len(trips), len(
                trips
            ) / len(sample)


def trip_state_as_of(tables):
    events_by_trip = dict(group(tables.coherent, "trip_id"))
    for lookup in tables.lookups:
        trip_events = events_by_trip.get(lookup.trip_id, ())
        events = [
            event for event in trip_events if event.ingested_at <= lookup.requested_at
        ]
        state = (None,) * 5
        if latest := max(events, key=rank, default=None):
            event_values = (
                latest.event_timestamp,
                latest.event_id,
                latest.current_station_id,
            )
            state = (*event_values, delay(latest), status(delay(latest)))
        yield lookup.lookup_id, len(events), *state


def trip_state_history(tables):
    for trip_id, events in group(tables.coherent, "trip_id"):
        deduped_events = deduplicate_by_timestamp(events)
        runs = [
            list(run)
            for _, run in groupby(deduped_events, lambda event: status(delay(event)))
        ]
        for version, (run, next_run) in enumerate(zip_longest(runs, runs[1:]), 1):
            peak_delay = None if delay(run[0]) is None else max(map(delay, run))
            validity_range = (
                run[0].event_timestamp,
                next_run and next_run[0].event_timestamp,
            )
            yield trip_id, version, status(peak_delay), *validity_range, len(
                run
            ), peak_delay


def punctuality_as_reported(tables):
    previous_states = {}
    for day in sorted({event.ingested_at.date() for event in tables.events}):
        trips = group(
            (e for e in tables.coherent if e.ingested_at.date() <= day), "trip_id"
        )
        states = {
            trip_id: status(delay(max(events, key=rank))) for trip_id, events in trips
        }
        counts = (
            Counter(states.values())[name] for name in ("DELAYED", "ON_TIME", "UNKNOWN")
        )
        yield day, len(states), *counts, len(previous_states.items() - states.items())
        previous_states = states
