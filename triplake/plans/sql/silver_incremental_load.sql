SELECT * EXCLUDE (is_stored, processed_at)
FROM (SELECT true AS is_stored, * FROM stored_trips UNION ALL SELECT false, * FROM loaded_trips)
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, current_station_id DESC,
             train_number DESC NULLS LAST, operator DESC NULLS LAST,
             origin_station_id DESC NULLS LAST, destination_station_id DESC NULLS LAST,
             current_station_name DESC NULLS LAST, scheduled_departure DESC NULLS LAST,
             actual_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST,
             actual_arrival DESC NULLS LAST, passengers_count DESC NULLS LAST,
             platform DESC NULLS LAST, is_stored DESC) = 1
