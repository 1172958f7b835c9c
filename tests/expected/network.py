import math
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

from tests.expected.tables import (
    DAY,
    MINUTE,
    delay_seconds,
    group,
    known,
    mean_delay,
    on_time_pct,
    deduplicate_by_timestamp,
    filter_by_status,
    max_delay,
)


def _route_key(trip):
    return trip.origin_station_id, trip.destination_station_id


def _get_trip_times(trip, kind):
    return getattr(trip, f"{kind}_departure"), getattr(trip, f"{kind}_arrival")


def _has_positive_duration(trip, kind="actual"):
    departure, arrival = _get_trip_times(trip, kind)
    return departure and arrival and departure < arrival


def _to_unit_vector(station):
    lat = math.radians(station.lat)
    lon = math.radians(station.lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def route_punctuality(tables):
    for route, trips in group(tables.trips, _route_key):
        if None not in route:
            stations = [tables.stations.get(station_id) for station_id in route]
            distance_km = (
                2 * 6371 * math.asin(math.dist(*map(_to_unit_vector, stations)) / 2)
                if all(stations)
                else None
            )
            names = (station and station.station_name for station in stations)
            yield *route, *names, distance_km, len(trips), on_time_pct(
                trips
            ), mean_delay(trips)


def segment_delay_gain(tables):
    deltas_by_segment = defaultdict(list)
    for _, events in group(tables.coherent, "trip_id"):
        events_with_delay = [
            event for event in events if delay_seconds(event) is not None
        ]
        for previous, current in pairwise(deduplicate_by_timestamp(events_with_delay)):
            delta = delay_seconds(current) - delay_seconds(previous)
            deltas_by_segment[
                previous.current_station_id, current.current_station_id
            ].append(delta)
    for (src, dst), deltas in deltas_by_segment.items():
        if src != dst:
            yield src, dst, len(deltas), sum(delta > 0 for delta in deltas), fmean(
                deltas
            ), max(deltas)


def trains_underway_peak(tables):
    trips = list(filter(_has_positive_duration, tables.trips))

    def get_active_trips(ts):
        return [
            trip for trip in trips if trip.actual_departure <= ts < trip.actual_arrival
        ]

    departures = sorted(known(trips, "actual_departure"))
    hourly_groups = group(
        departures, lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    )
    for hour, timestamps in hourly_groups:
        peak_at = max(timestamps, key=lambda ts: len(get_active_trips(ts)))
        peak_trips = get_active_trips(peak_at)
        yield hour, len(timestamps), len(peak_trips), peak_at, len(
            filter_by_status(peak_trips, "DELAYED")
        )


def station_disruption_episodes(tables):
    delayed = [
        trip
        for trip in filter_by_status(tables.trips, "DELAYED")
        if trip.event_timestamp
    ]
    delayed.sort(key=lambda trip: trip.event_timestamp)
    for station, trips in group(delayed, "current_station_id"):
        episodes = [trips[:1]]
        for previous, trip in pairwise(trips):
            if trip.event_timestamp - previous.event_timestamp > 30 * MINUTE:
                episodes.append([])
            episodes[-1].append(trip)
        for episode in episodes:
            time_range = episode[0].event_timestamp, episode[-1].event_timestamp
            yield station, *time_range, len(episode), len(
                set(known(episode, "operator"))
            ), max_delay(episode)


def missed_connections(tables):
    for trip in tables.trips:
        if None in (
            trip.destination_station_id,
            trip.scheduled_arrival,
            trip.actual_arrival,
        ):
            continue
        connecting_departures = [
            other.actual_departure
            for other in tables.trips
            if other is not trip
            and other.origin_station_id == trip.destination_station_id
            and other.actual_departure
            and other.scheduled_departure
            and 5 * MINUTE
            <= other.scheduled_departure - trip.scheduled_arrival
            <= 30 * MINUTE
        ]
        n_missed = sum(
            ts < trip.actual_arrival + 5 * MINUTE for ts in connecting_departures
        )
        yield trip.trip_id, trip.destination_station_id, len(
            connecting_departures
        ), n_missed


def knock_on_delay_chains(tables):
    eligible_trips = filter(
        _has_positive_duration, filter_by_status(tables.trips, "DELAYED")
    )
    trips = sorted(eligible_trips, key=lambda trip: trip.trip_id)

    def find_predecessor(trip):
        candidates = (
            other
            for other in trips
            if None not in (trip.operator, trip.origin_station_id)
            and other.operator == trip.operator
            and other.destination_station_id == trip.origin_station_id
            and 0 * MINUTE
            <= trip.actual_departure - other.actual_arrival
            <= 15 * MINUTE
        )
        return max(candidates, key=lambda other: other.actual_arrival, default=None)

    for trip in trips:
        chain = [trip]
        while predecessor := find_predecessor(chain[-1]):
            chain.append(predecessor)
        trip_ids = known(chain, "trip_id")
        yield trip_ids[0], [*trip_ids, None][1], trip_ids[-1], len(trip_ids) - 1


def journey_delay_from_hub(tables):
    eligible_trips = [
        trip
        for trip in tables.trips
        if None not in _route_key(trip)
        and _has_positive_duration(trip)
        and _has_positive_duration(trip, "scheduled")
    ]
    ((hub, _),) = Counter(
        sorted(known(eligible_trips, "origin_station_id"))
    ).most_common(1)

    def find_earliest_arrivals(trips, kind):
        arrivals = {}
        legs = sorted(
            (*_get_trip_times(trip, kind), *_route_key(trip)) for trip in trips
        )
        for departure, arrival, src, dst in legs:
            if src == hub or (src in arrivals and arrivals[src] <= departure):
                arrivals[dst] = min(arrival, arrivals.get(dst, arrival))
        return arrivals

    for day, trips in group(
        eligible_trips, lambda trip: trip.scheduled_departure.date()
    ):
        scheduled = find_earliest_arrivals(trips, "scheduled")
        actual = find_earliest_arrivals(trips, "actual")
        for station in {*scheduled, *actual} - {hub}:
            yield day, station, scheduled.get(station), actual.get(station)


def station_centrality(tables):
    trips = [trip for trip in tables.trips if len({*_route_key(trip)} - {None}) == 2]
    stations = {station for trip in trips for station in _route_key(trip)}
    out_degree = Counter(known(trips, "origin_station_id"))
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(20):
        dangling_mass = sum(
            scores[station] for station in stations if not out_degree[station]
        )
        contribs = dict.fromkeys(stations, dangling_mass / len(stations))
        for src, dst in map(_route_key, trips):
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            station: 0.15 / len(stations) + 0.85 * contribs[station]
            for station in stations
        }
    for station in stations:
        inbound = [trip for trip in trips if trip.destination_station_id == station]
        yield station, scores[station], len(inbound), len(
            filter_by_status(inbound, "DELAYED")
        )


def network_components(tables):
    eligible_trips = [
        trip for trip in tables.trips if {*_route_key(trip)} <= tables.stations.keys()
    ]
    for station in tables.stations:
        component, size = {station}, 0
        while size < (size := len(component)):
            trips = [
                trip
                for trip in eligible_trips
                if component.intersection(_route_key(trip))
            ]
            component.update(*map(_route_key, trips))
        yield station, min(component), len(component), len(trips), on_time_pct(trips)


def service_run_calendar(tables):
    eligible_trips = (
        t for t in tables.trips if t.train_number is not None and t.scheduled_departure
    )
    for service, trips in group(eligible_trips, "operator", "train_number"):
        by_day = dict(group(trips, lambda trip: trip.scheduled_departure.date()))
        date_range = (
            min(by_day) + offset * DAY
            for offset in range((max(by_day) - min(by_day)).days + 1)
        )
        for _, days in group(date_range, lambda day: day.weekday()):
            n_scheduled_days = len(by_day.keys() & days)
            for day in (
                days
                if n_scheduled_days >= 3 and n_scheduled_days > len(days) / 2
                else ()
            ):
                day_trips = by_day.get(day, [])
                has_departed = any(
                    trip.actual_departure or trip.actual_arrival for trip in day_trips
                )
                outcome = (
                    "ran"
                    if has_departed
                    else "not_departed" if day_trips else "missing"
                )
                yield *service, day, len(days), n_scheduled_days, len(
                    day_trips
                ), outcome
