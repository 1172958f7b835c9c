SELECT 'kpi' AS panel,
       unnest(['total_trips', 'delayed_trips', 'on_time_pct', 'avg_delay_minutes',
               'max_delay_minutes']) AS item,
       unnest([total_trips, delayed_trips, on_time_pct, avg_delay_minutes,
               max_delay_minutes]) AS amount
FROM headline_figures
UNION ALL
SELECT 'bands', bucket, count(*) FROM banded_trips GROUP BY bucket
UNION ALL
SELECT 'stations', current_station_id, coalesce(avg_delay_minutes, 0)
FROM ranked_stations
WHERE rank_no <= 12
UNION ALL
(SELECT 'worst', trip_id, delay_minutes
 FROM stored_trips
 WHERE delay_minutes > 10
 ORDER BY delay_minutes DESC, trip_id
 LIMIT 100)
