SELECT operator, threshold_minutes,
       count(*) FILTER (delay_minutes > threshold_minutes) AS delayed_trips,
       count(*) FILTER (delay_minutes <= threshold_minutes) AS on_time_trips,
       count(*) FILTER (delay_minutes IS NULL) AS unknown_trips,
       round(10000 * on_time_trips / count(*)) / 100 AS on_time_pct
FROM (SELECT operator, delay_minutes, unnest(range(61))::INT AS threshold_minutes FROM stored_trips)
GROUP BY operator, threshold_minutes
