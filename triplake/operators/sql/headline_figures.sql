-- The punctuality of all of Silver.
SELECT count(*) AS total_trips,
       count(*) FILTER (delay_status = 'DELAYED') AS delayed_trips,
       count(*) FILTER (delay_status = 'ON_TIME') AS on_time_trips,
       count(*) FILTER (delay_status = 'UNKNOWN') AS unknown_trips,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes,
       round(10000 * on_time_trips / nullif(total_trips, 0)) / 100 AS on_time_pct
FROM stored_trips
