WITH daily AS (
    SELECT current_station_id, trip_date, count(*) AS trips,
           count(*) FILTER (delay_status = 'DELAYED') AS delayed_trips
    FROM stored_trips
    WHERE trip_date IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT d.*,
           coalesce(sum(e.trips), 0)::BIGINT AS baseline_trips,
           coalesce(sum(e.delayed_trips), 0)::BIGINT AS baseline_delayed
    FROM daily d
    LEFT JOIN daily e ON e.current_station_id = d.current_station_id
                     AND e.trip_date BETWEEN d.trip_date - 28 AND d.trip_date - 1
    GROUP BY ALL)
SELECT *,
       (delayed_trips * baseline_trips - trips * baseline_delayed)
           / sqrt(nullif(trips * baseline_delayed * (baseline_trips - baseline_delayed), 0))
           AS z_score
FROM compared
