SELECT rank_no, current_station_id,
       coalesce(station_name, current_station_id) AS label,
       coalesce(avg_delay_minutes, 0) AS avg_delay_minutes
FROM ranked_stations
WHERE rank_no <= 12
