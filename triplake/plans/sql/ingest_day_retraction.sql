WITH with_the_day AS (
    SELECT DISTINCT ON (trip_id) * FROM ruled_events WHERE coherent ORDER BY recency DESC
), without_it AS (
    SELECT DISTINCT ON (trip_id) * FROM ruled_events
    WHERE coherent AND ingest_date != DATE '2026-03-23'
    ORDER BY recency DESC
), corrected AS (
    SELECT *, 'replaced' AS change_type FROM without_it
    UNION ALL BY NAME
    SELECT *, 'restored' AS change_type FROM stored_trips ANTI JOIN without_it USING (trip_id)
)
SELECT trip_id, coalesce(change_type, 'deleted') AS change_type,
       was.event_timestamp AS old_event_timestamp, was.event_id AS old_event_id,
       was.delay_minutes AS old_delay_minutes, was.delay_status AS old_delay_status,
       was.trip_date AS old_trip_date,
       corrected.event_timestamp AS new_event_timestamp, corrected.event_id AS new_event_id,
       corrected.delay_minutes AS new_delay_minutes, corrected.delay_status AS new_delay_status,
       corrected.trip_date AS new_trip_date
FROM with_the_day was
LEFT JOIN corrected USING (trip_id)
WHERE was.recency IS DISTINCT FROM corrected.recency
