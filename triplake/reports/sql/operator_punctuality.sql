SELECT row_number() OVER (ORDER BY count(*) DESC, operator NULLS LAST)::INT AS rank_no,
       operator,
       count(*) AS trips,
       round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes,
       round(10000 * count(*) FILTER (delay_status = 'ON_TIME') / count(*)) / 100 AS on_time_pct
FROM stored_trips
GROUP BY operator
