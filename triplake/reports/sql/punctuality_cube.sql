SELECT grouping(operator, current_station_id, week_start)::INT AS grain,
       operator, current_station_id, week_start,
       count(*) AS trips,
       count(*) FILTER (delay_status = 'DELAYED') AS delayed_trips,
       round(10000 * count(*) FILTER (delay_status = 'ON_TIME') / count(*)) / 100 AS on_time_pct,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes
FROM (SELECT *, date_trunc('week', trip_date)::DATE AS week_start FROM stored_trips)
GROUP BY CUBE (operator, current_station_id, week_start)
HAVING count(*) > 0
