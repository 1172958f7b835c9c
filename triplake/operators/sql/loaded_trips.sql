-- The Silver row of each trip's latest coherent Bronze event.
SELECT trip_id, train_number, operator, origin_station_id, destination_station_id,
       current_station_id, current_station_name, scheduled_departure, actual_departure,
       scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform,
       delay_minutes, is_delayed, delay_status, trip_date,
       TIMESTAMP '2026-04-20' AS processed_at, event_id
FROM ruled_events
WHERE coherent
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recency DESC) = 1
