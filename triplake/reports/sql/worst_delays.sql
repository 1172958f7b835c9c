SELECT row_number() OVER (ORDER BY delay_minutes DESC, trip_id)::INT AS rank_no,
       trip_id, train_number, operator, current_station_name, delay_minutes, delay_status
FROM stored_trips
WHERE delay_minutes IS NOT NULL
QUALIFY rank_no <= 10
