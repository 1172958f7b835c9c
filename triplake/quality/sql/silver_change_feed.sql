WITH same AS (
    SELECT * EXCLUDE (delay_minutes, is_delayed, delay_status, trip_date, processed_at)
    FROM loaded_trips
    INTERSECT
    SELECT * EXCLUDE (delay_minutes, is_delayed, delay_status, trip_date, processed_at)
    FROM stored_trips)
SELECT e.trip_id,
       CASE WHEN s.trip_id IS NULL THEN 'insert'
            WHEN e.trip_id IN (SELECT trip_id FROM same) THEN 'unchanged'
            WHEN coalesce(e.event_timestamp, '-infinity') < s.event_timestamp THEN 'regress'
            ELSE 'update' END AS change_type,
       s.delay_status AS old_status, e.delay_status AS new_status,
       s.trip_date AS old_date, e.trip_date AS new_date
FROM loaded_trips e
LEFT JOIN stored_trips s ON s.trip_id = e.trip_id
