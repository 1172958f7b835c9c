SELECT current_station_id, trip_date,
       row_number() OVER (station_day ORDER BY delay_minutes DESC, trip_id)::INT AS rank_no,
       trip_id, train_number, operator, delay_minutes,
       count(*) OVER station_day AS late_trips
FROM stored_trips
WHERE delay_minutes > 5
WINDOW station_day AS (PARTITION BY current_station_id, trip_date)
QUALIFY rank_no <= 3
