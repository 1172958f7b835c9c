from collections import Counter, defaultdict
from decimal import Decimal
from types import NoneType, SimpleNamespace

from tests import plain_gate
from tests.expected.tables import (
    date_of,
    delay,
    group,
    inversion,
    known,
    nulls_first_key,
    percentile,
    rank,
    ratio,
    seconds_between,
    status,
)
from triplake.schema import EVENT_FIELDS, JOURNEY_TIMES, TIME_FIELDS


def _is_delayed(minutes):
    return None if minutes is None else minutes > 5


def ingest_funnel_daily(tables):
    outcomes = defaultdict(Counter)
    valid_by_trip = defaultdict(list)
    for request in sorted(tables.requests, key=lambda request: request.received_at):
        day = request.received_at.date()
        for element in plain_gate.parse_body_elements(request.body):
            reason, _, event = plain_gate.validate_element(element)
            outcome = reason or (
                "guard" if inversion(SimpleNamespace(**event)) else "superseded"
            )
            outcomes[day][outcome] += 1
            if outcome == "superseded":
                valid_by_trip[event["trip_id"]].append((event["event_timestamp"], day))
    for updates in valid_by_trip.values():
        outcomes[max(updates, key=lambda update: update[0])[1]].update(
            kept=1, superseded=-1
        )
    names = (
        "MALFORMED_PAYLOAD",
        "SCHEMA_VALIDATION_FAILED",
        "guard",
        "superseded",
        "kept",
    )
    for day, requests in group(
        tables.requests, lambda request: request.received_at.date()
    ):
        yield day, len(requests), outcomes[day].total(), *(
            outcomes[day][name] for name in names
        )


def payload_schema_drift(tables):
    json_types = {
        str: "string",
        bool: "boolean",
        NoneType: "null",
        list: "array",
        dict: "object",
    }
    json_types |= {int: "number", Decimal: "number"}
    seen_at = defaultdict(list)
    for request in tables.requests:
        for element in plain_gate.parse_body_elements(request.body):
            for key, value in element.items() if isinstance(element, dict) else ():
                seen_at[key, json_types[type(value)]].append(request.received_at)
    for (key, json_type), timestamps in seen_at.items():
        yield key, json_type, key in EVENT_FIELDS, len(timestamps), min(
            timestamps
        ), max(timestamps)


def dead_letter_error_profile(tables):
    for day, envelopes in group(
        tables.envelopes, lambda envelope: envelope.rejected_at.date()
    ):
        counts = Counter()
        for envelope in envelopes:
            errors = (error or {} for error in envelope.errors or [None])
            error_keys = {
                ((error.get("loc") or [None])[0], error.get("type")) for error in errors
            }
            counts.update(
                (envelope.reason_code, *error_key) for error_key in error_keys
            )
        for key, count in counts.items():
            yield day, *key, count, ratio(100 * count, len(envelopes))


def event_rule_verdicts(tables):
    for event in tables.events:
        times = (getattr(event, name) for name in TIME_FIELDS)
        minutes = delay(event)
        rule_results = inversion(event), minutes, _is_delayed(minutes), status(minutes)
        yield event.trip_id, event.event_id, *times, *rule_results, date_of(
            event.event_timestamp
        )


def bronze_field_profile(tables):
    for day, events in group(tables.raw_events, lambda event: event.ingested_at.date()):
        for name in EVENT_FIELDS:
            values = known(events, name)
            n_blank = sum(not str(value).strip() for value in values)
            n_unparseable = sum(
                name in TIME_FIELDS and not plain_gate.try_parse_timestamp(v)
                for v in values
            )
            yield day, name, len(events), len(events) - len(
                values
            ), n_blank, n_unparseable, len(set(values))


def event_id_conflicts(tables):
    for event_id, events in group(tables.events, "event_id"):
        variants = set(map(rank, events))
        trip_ids = set(known(events, "trip_id"))
        ingest_times = known(events, "ingested_at")
        if event_id and len(variants) > 1:
            yield event_id, len(events), len(variants), len(trip_ids), min(
                ingest_times
            ), max(ingest_times)


def event_lateness(tables):
    timestamped_events = [event for event in tables.events if event.event_timestamp]
    events_by_trip = dict(group(timestamped_events, "trip_id"))

    def is_out_of_order(event):
        return any(
            other.ingested_at < event.ingested_at
            and other.event_timestamp > event.event_timestamp
            for other in events_by_trip[event.trip_id]
        )

    for operator, events in group(timestamped_events, "operator"):
        lags = [
            seconds_between(event.event_timestamp, event.ingested_at)
            for event in events
        ]
        counts = sum(map(is_out_of_order, events)), sum(lag < 0 for lag in lags)
        late_counts = (sum(lag > limit for lag in lags) for limit in (3600, 86400))
        yield operator, len(lags), *counts, *late_counts, percentile(
            lags, 50
        ), percentile(lags, 99)


def contested_trip_states(tables):
    distinct_events = {
        rank(event): event for event in tables.events if event.event_timestamp
    }
    for trip_id, events in group(distinct_events.values(), "trip_id"):
        if valid_events := [event for event in events if not inversion(event)]:
            latest_ts = max(known(valid_events, "event_timestamp"))
            tied_statuses = [
                status(delay(event))
                for event in valid_events
                if event.event_timestamp == latest_ts
            ]
            n_newer = sum(event.event_timestamp > latest_ts for event in events)
            if len(tied_statuses) > 1 or n_newer:
                yield trip_id, latest_ts, len(tied_statuses), len(
                    set(tied_statuses)
                ), n_newer


def station_reference_audit(tables):
    role_counters = [
        Counter(known(tables.events, f"{role}_station_id"))
        for role in ("current", "origin", "destination")
    ]
    events_by_station = dict(group(tables.events, "current_station_id"))
    for station_id in set(tables.stations).union(*role_counters):
        counts = [counter[station_id] for counter in role_counters]
        if station_id not in tables.stations:
            yield station_id, None, "unknown", *counts, 0
            continue
        name = tables.stations[station_id].station_name
        reported_names = known(
            events_by_station.get(station_id, ()), "current_station_name"
        )
        finding = "known" if any(counts) else "unused"
        yield station_id, name, finding, *counts, len(
            reported_names
        ) - reported_names.count(name)


def silver_change_feed(tables):
    existing_trips = {trip.trip_id: trip for trip in tables.trips}
    for trip_id, events in group(tables.coherent, "trip_id"):
        old = existing_trips.get(trip_id)
        new = max(events, key=rank)
        if old is None:
            change_type = "insert"
        elif nulls_first_key(new.event_timestamp) < nulls_first_key(
            old.event_timestamp
        ):
            change_type = "regress"
        else:
            change_type = "unchanged" if rank(new) == rank(old) else "update"
        statuses = old and old.delay_status, status(delay(new))
        yield trip_id, change_type, *statuses, old and old.trip_date, date_of(
            new.event_timestamp
        )


def silver_rule_audit(tables):
    for trip in tables.trips:
        checks = {
            "time_order": not inversion(trip),
            "delay": trip.delay_minutes == delay(trip),
            "flag": trip.is_delayed == _is_delayed(trip.delay_minutes),
            "status": trip.delay_status == status(trip.delay_minutes),
            "trip_date": trip.trip_date == date_of(trip.event_timestamp),
        }
        yield from (
            (trip.trip_id, rule, trip.processed_at)
            for rule in checks
            if not checks[rule]
        )


def lost_trips(tables):
    payloads = (
        plain_gate.parse_json(envelope.original_payload)
        for envelope in tables.envelopes
    )
    raw_ids = (
        payload.get("trip_id") for payload in payloads if isinstance(payload, dict)
    )
    reject_counters = [
        Counter(
            raw_id.strip()
            for raw_id in raw_ids
            if isinstance(raw_id, str) and raw_id.strip()
        ),
        Counter(known(tables.temporal_rejects, "trip_id")),
        Counter(known(filter(inversion, tables.events), "trip_id")),
    ]
    for trip_id in set().union(*reject_counters) - set(
        known(tables.trips + tables.coherent, "trip_id")
    ):
        yield trip_id, *(counter[trip_id] for counter in reject_counters)


def single_record_proof(tables):
    update_counts = Counter(known(tables.coherent, "trip_id"))
    silver_ids = known(tables.trips, "trip_id")
    return [
        (trip_id, 1, update_counts[trip_id], trip_id in silver_ids)
        for trip_id in {*update_counts, *silver_ids}
    ]


def trip_record_completion(tables):
    columns = [
        "train_number",
        "operator",
        "origin_station_id",
        "destination_station_id",
    ]
    columns += [*JOURNEY_TIMES, "passengers_count"]
    for trip_id, events in group(
        sorted(tables.coherent, key=rank, reverse=True), "trip_id"
    ):
        latest, values = events[0], {
            name: [*known(events, name), None][0] for name in columns
        }
        for time_columns in (JOURNEY_TIMES[::2], JOURNEY_TIMES[1::2]):
            departure, arrival = map(values.get, time_columns)
            if departure and arrival and arrival < departure:
                values |= {name: getattr(latest, name) for name in time_columns}
        n_filled = sum(value != getattr(latest, name) for name, value in values.items())
        minutes = delay(SimpleNamespace(**values))
        state = (
            trip_id,
            latest.current_station_id,
            latest.event_timestamp,
            *values.values(),
        )
        yield *state, n_filled, minutes, status(minutes), status(delay(latest))
