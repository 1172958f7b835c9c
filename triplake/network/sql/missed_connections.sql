SELECT a.trip_id, a.destination_station_id,
       count(d.actual_departure) AS connections,
       count(*) FILTER (d.actual_departure < a.actual_arrival + INTERVAL 5 MINUTE) AS missed
FROM stored_trips a
LEFT JOIN stored_trips d
       ON d.origin_station_id = a.destination_station_id AND d.trip_id != a.trip_id
      AND d.scheduled_departure >= a.scheduled_arrival + INTERVAL 5 MINUTE
      AND d.scheduled_departure <= a.scheduled_arrival + INTERVAL 30 MINUTE
WHERE a.destination_station_id IS NOT NULL
  AND a.scheduled_arrival IS NOT NULL AND a.actual_arrival IS NOT NULL
GROUP BY ALL
