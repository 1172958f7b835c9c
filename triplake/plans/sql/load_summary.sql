SELECT (SELECT count(*) FROM bronze_events) AS events_read,
       (SELECT count(*) FROM ruled_events WHERE NOT coherent) AS temporal_rejected,
       (SELECT count(*) FROM loaded_trips) AS unique_trips,
       count(*) AS silver_rows,
       count(*) FILTER (delay_status = 'DELAYED') AS delayed_trips
FROM merged_trips
