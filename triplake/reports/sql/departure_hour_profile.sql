SELECT isodow(scheduled_departure)::INT AS weekday_no,
       hour(scheduled_departure)::INT AS hour_no,
       count(*) AS trips,
       count(*) FILTER (delay_status = 'DELAYED') AS delayed_trips,
       round(10000 * count(*) FILTER (delay_status = 'ON_TIME') / count(*)) / 100 AS on_time_pct,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes
FROM stored_trips
GROUP BY ALL
