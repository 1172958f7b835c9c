SELECT * FROM loaded_trips
