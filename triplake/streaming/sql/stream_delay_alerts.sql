SELECT trip_id, level_minutes,
       min(event_timestamp) FILTER (delay_minutes > level_minutes) AS raised_at,
       max(event_timestamp) FILTER (delay_minutes > level_minutes) AS last_exceeded_at,
       max(event_timestamp) > last_exceeded_at AS cleared
FROM (SELECT *, unnest([5, 15, 30]) AS level_minutes FROM ruled_events)
WHERE coherent AND delay_minutes IS NOT NULL
GROUP BY trip_id, level_minutes
HAVING raised_at IS NOT NULL
