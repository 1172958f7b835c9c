SELECT event_id,
       sum(copies)::BIGINT AS total_rows,
       count(*) AS variants,
       count(DISTINCT trip_id) AS trips,
       min(first_ingested_at) AS first_ingested_at,
       max(last_ingested_at) AS last_ingested_at
FROM unique_events
WHERE event_id != ''
GROUP BY event_id
HAVING variants > 1
