WITH events AS (
    SELECT *, max(event_timestamp) FILTER (coherent) OVER (PARTITION BY trip_id) AS state_at
    FROM ruled_events)
SELECT trip_id, state_at,
       count(DISTINCT recency) FILTER (coherent AND event_timestamp = state_at) AS tied_events,
       count(DISTINCT delay_status) FILTER (coherent AND event_timestamp = state_at)
           AS tied_statuses,
       count(DISTINCT recency) FILTER (event_timestamp > state_at) AS newer_rejected
FROM events
GROUP BY ALL
HAVING tied_events > 1 OR newer_rejected > 0
