SELECT trip_id, current_station_id, event_timestamp::VARCHAR AS event_timestamp, event_id,
       train_number, operator, origin_station_id, destination_station_id, current_station_name,
       scheduled_departure::VARCHAR AS scheduled_departure,
       actual_departure::VARCHAR AS actual_departure,
       scheduled_arrival::VARCHAR AS scheduled_arrival,
       actual_arrival::VARCHAR AS actual_arrival,
       passengers_count, platform, 'TEMPORAL_LOGIC_VIOLATION' AS reason_code, reason_human,
       ingest_date
FROM ruled_events
WHERE NOT coherent
