WITH spaced AS (
    SELECT trip_id, event_timestamp,
           event_timestamp - lag(event_timestamp) OVER (PARTITION BY trip_id ORDER BY recency)
               AS gap
    FROM ruled_events
    WHERE event_timestamp IS NOT NULL),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE)
               OVER (PARTITION BY trip_id ORDER BY event_timestamp) AS session_no
    FROM spaced)
SELECT trip_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS reports
FROM numbered
GROUP BY trip_id, session_no
