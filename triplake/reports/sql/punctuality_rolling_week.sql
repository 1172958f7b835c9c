WITH daily AS (
    SELECT operator, trip_date, count(*) AS n, count(*) FILTER (delay_status = 'ON_TIME') AS good
    FROM stored_trips
    GROUP BY ALL),
aged AS (
    SELECT d.operator, d.trip_date, d.trip_date - e.trip_date AS age, e.n, e.good
    FROM daily d
    JOIN daily e ON e.operator IS NOT DISTINCT FROM d.operator
                AND e.trip_date BETWEEN d.trip_date - 13 AND d.trip_date)
SELECT operator, trip_date,
       sum(n) FILTER (age = 0)::BIGINT AS trips,
       round(10000 * sum(good) FILTER (age = 0) / trips) / 100 AS on_time_pct,
       sum(n) FILTER (age < 7)::BIGINT AS week_trips,
       round(10000 * sum(good) FILTER (age < 7) / week_trips) / 100 AS week_on_time_pct,
       round(10000 * sum(good) FILTER (age >= 7) / sum(n) FILTER (age >= 7)) / 100
           AS prior_week_on_time_pct
FROM aged
GROUP BY operator, trip_date
