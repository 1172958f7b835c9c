SELECT operator, train_number,
       min(trip_date) AS first_date,
       max(trip_date) AS last_date,
       count(DISTINCT trip_date)::INT AS streak_days,
       count(*) AS delayed_trips,
       max(delay_minutes) AS max_delay_minutes
FROM (
    SELECT *,
           trip_date
               - dense_rank() OVER (PARTITION BY operator, train_number ORDER BY trip_date)::INT
               AS streak
    FROM stored_trips
    WHERE delay_status = 'DELAYED' AND train_number IS NOT NULL AND trip_date IS NOT NULL)
GROUP BY operator, train_number, streak
HAVING streak_days >= 3
