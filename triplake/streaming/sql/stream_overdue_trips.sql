SELECT trip_id,
       min(actual_departure) AS departed_at,
       max(scheduled_arrival) AS due_at,
       max(ingested_at) AS last_heard_at
FROM ruled_events
WHERE coherent
GROUP BY trip_id
HAVING departed_at IS NOT NULL
   AND count(actual_arrival) FILTER (current_station_id = destination_station_id) = 0
   AND due_at < (SELECT max(ingested_at) FROM ruled_events) - INTERVAL 60 MINUTE
