SELECT trip_date,
       count(*) AS trips,
       count(*) FILTER (operator = 'O''Drummel Link') AS operator_trips,
       count(*) FILTER (operator = 'O''Drummel Link' AND delay_minutes > 10) AS operator_late
FROM stored_trips
GROUP BY ALL
