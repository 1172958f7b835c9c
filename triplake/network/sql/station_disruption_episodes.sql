WITH spaced AS (
    SELECT *,
           event_timestamp
               - lag(event_timestamp)
                   OVER (PARTITION BY current_station_id ORDER BY event_timestamp)
               AS gap
    FROM stored_trips
    WHERE delay_status = 'DELAYED' AND event_timestamp IS NOT NULL),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE)
               OVER (PARTITION BY current_station_id ORDER BY event_timestamp) AS episode
    FROM spaced)
SELECT current_station_id,
       min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at,
       count(*) AS trips,
       count(DISTINCT operator) AS operators,
       max(delay_minutes) AS max_delay_minutes
FROM numbered
GROUP BY current_station_id, episode
