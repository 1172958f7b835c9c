WITH kept AS (
    SELECT *
    FROM ruled_events
    WHERE coherent AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, event_timestamp ORDER BY recency DESC) = 1),
marked AS (
    SELECT *, lag(delay_status) OVER (PARTITION BY trip_id ORDER BY recency) AS earlier_status
    FROM kept),
numbered AS (
    SELECT *,
           count(*) FILTER (delay_status IS DISTINCT FROM earlier_status)
               OVER (PARTITION BY trip_id ORDER BY recency)::INT AS version_no
    FROM marked)
SELECT trip_id, version_no, delay_status,
       min(event_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY trip_id ORDER BY version_no) AS valid_to,
       count(*) AS reports,
       max(delay_minutes) AS max_delay_minutes
FROM numbered
GROUP BY trip_id, version_no, delay_status
