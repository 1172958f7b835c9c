SELECT current_station_id, date_trunc('hour', event_timestamp) AS window_start,
       count(*) AS reports,
       count(*) FILTER (delay_minutes > 5) AS delayed_reports,
       count(*) FILTER (delay_minutes IS NULL) AS unknown_reports,
       max(delay_minutes) AS max_delay_minutes
FROM ruled_events
WHERE coherent AND event_timestamp IS NOT NULL
GROUP BY ALL
