SELECT (SELECT count(*) FROM bronze_events) AS raw_events,
       true AS silver_ready,
       count(*) AS silver_rows,
       max(processed_at) AS latest_load,
       (SELECT count(*) FROM schema_rejects) AS schema_rejected,
       (SELECT count(*) FROM temporal_rejects) AS temporal_rejected
FROM stored_trips
