SELECT trip_date, operator,
       count(*) AS trips,
       count(*) FILTER (delay_status = 'DELAYED') AS delayed_trips,
       count(*) FILTER (delay_status = 'ON_TIME') AS on_time_trips,
       count(*) FILTER (delay_status = 'UNKNOWN') AS unknown_trips,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes
FROM merged_trips
GROUP BY ALL
