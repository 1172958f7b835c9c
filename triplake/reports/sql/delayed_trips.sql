SELECT row_number() OVER (ORDER BY delay_minutes DESC, trip_id)::INT AS rank_no,
       trip_id, train_number, operator, current_station_name, delay_minutes, delay_status,
       scheduled_arrival, actual_arrival
FROM stored_trips
WHERE delay_minutes > 5
QUALIFY rank_no <= 50
