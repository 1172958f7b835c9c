SELECT count(*) AS total_trips,
       count(*) FILTER (delay_minutes > 5) AS delayed_trips,
       count(*) FILTER (delay_minutes <= 5) AS on_time_trips,
       count(*) FILTER (delay_minutes IS NULL) AS unknown_trips,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes,
       round(10000 * on_time_trips / nullif(total_trips, 0)) / 100 AS on_time_pct
FROM requested_trips
