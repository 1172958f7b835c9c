SELECT 'before' AS stage, * FROM headline_figures
UNION ALL
SELECT 'after',
       count(*) AS total_trips,
       count(*) FILTER (delay_status = 'DELAYED'),
       count(*) FILTER (delay_status = 'ON_TIME') AS on_time_trips,
       count(*) FILTER (delay_status = 'UNKNOWN'),
       round(avg(round(100 * delay_minutes))) / 100,
       max(delay_minutes),
       round(10000 * on_time_trips / nullif(total_trips, 0)) / 100
FROM merged_trips
