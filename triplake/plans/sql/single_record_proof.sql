SELECT trip_id,
       count(*) AS occurrences,
       (SELECT count(*) FROM ruled_events e WHERE e.trip_id = m.trip_id AND coherent) AS updates,
       trip_id IN (SELECT trip_id FROM silver_trips) AS was_stored
FROM merged_trips m
GROUP BY trip_id
