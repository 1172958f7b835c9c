SELECT trip_id, event_id, event_timestamp, scheduled_departure, actual_departure,
       scheduled_arrival, actual_arrival, reason_human, delay_minutes, is_delayed, delay_status,
       trip_date
FROM ruled_events
