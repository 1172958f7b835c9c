-- Silver after a full load.
SELECT * FROM loaded_trips
UNION ALL
SELECT * FROM stored_trips ANTI JOIN loaded_trips USING (trip_id)
