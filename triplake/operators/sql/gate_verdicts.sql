-- Each element's outcome at the gate, with its fields in normal form.
SELECT request_id, element_no, received_at, received_at::DATE AS ingest_date,
       CASE WHEN count(key_name) = 0 THEN 'MALFORMED_PAYLOAD'
            WHEN count(error_type) > 0 THEN 'SCHEMA_VALIDATION_FAILED'
            ELSE 'ACCEPTED' END AS outcome,
       max(word) FILTER (key_name = 'trip_id') AS trip_id,
       max(word) FILTER (key_name = 'current_station_id') AS current_station_id,
       max(instant) FILTER (key_name = 'event_timestamp') AS event_timestamp,
       max(word) FILTER (key_name = 'event_id') AS event_id,
       max(word) FILTER (key_name = 'train_number') AS train_number,
       coalesce(max(word) FILTER (key_name = 'operator'), 'ÖBB') AS operator,
       max(word) FILTER (key_name = 'origin_station_id') AS origin_station_id,
       max(word) FILTER (key_name = 'destination_station_id') AS destination_station_id,
       max(word) FILTER (key_name = 'current_station_name') AS current_station_name,
       max(instant) FILTER (key_name = 'scheduled_departure') AS scheduled_departure,
       max(instant) FILTER (key_name = 'actual_departure') AS actual_departure,
       max(instant) FILTER (key_name = 'scheduled_arrival') AS scheduled_arrival,
       max(instant) FILTER (key_name = 'actual_arrival') AS actual_arrival,
       max(amount) FILTER (key_name = 'passengers_count') AS passengers_count,
       max(word) FILTER (key_name = 'platform') AS platform
FROM request_elements
LEFT JOIN checked_fields USING (request_id, element_no)
GROUP BY request_id, element_no, received_at
