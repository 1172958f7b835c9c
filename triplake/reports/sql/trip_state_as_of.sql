SELECT lookup_id, count(recency) OVER (PARTITION BY lookup_id) AS known_events,
       event_timestamp, event_id, current_station_id, delay_minutes, delay_status
FROM trip_lookups l
LEFT JOIN (SELECT * FROM ruled_events WHERE coherent) e
       ON e.trip_id = l.trip_id AND epoch_us(ingested_at) <= epoch_us(requested_at)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY recency DESC) = 1
