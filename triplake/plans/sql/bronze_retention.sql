SELECT trip_id, current_station_id, event_timestamp, event_id, train_number, operator,
       origin_station_id, destination_station_id, current_station_name, scheduled_departure,
       actual_departure, scheduled_arrival, actual_arrival, passengers_count, platform, ingested_at,
       CASE WHEN ingested_at >= TIMESTAMP '2026-04-06' THEN 'recent'
            WHEN coherent AND row_number() OVER (
                PARTITION BY trip_id, coherent ORDER BY recency DESC, ingested_at DESC) = 1
            THEN 'retained'
            ELSE 'archived' END AS outcome
FROM ruled_events
