SELECT * EXCLUDE (processed_at) FROM loaded_trips
