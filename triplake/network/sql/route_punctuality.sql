SELECT origin_station_id, destination_station_id,
       o.station_name AS origin_name, d.station_name AS destination_name,
       2 * 6371 * asin(sqrt(
           sin(radians(d.lat - o.lat) / 2) ^ 2
           + cos(radians(o.lat)) * cos(radians(d.lat)) * sin(radians(d.lon - o.lon) / 2) ^ 2))
           AS distance_km,
       count(*) AS trips,
       round(10000 * count(*) FILTER (delay_status = 'ON_TIME') / count(*)) / 100 AS on_time_pct,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes
FROM stored_trips
LEFT JOIN stations o ON o.station_id = origin_station_id
LEFT JOIN stations d ON d.station_id = destination_station_id
WHERE origin_station_id IS NOT NULL AND destination_station_id IS NOT NULL
GROUP BY ALL
