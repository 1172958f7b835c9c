SELECT operator,
       count(*) AS trips,
       count(*) FILTER (delay_minutes > 5) AS delayed_trips,
       count(*) FILTER (delay_minutes <= 5) AS on_time_trips,
       count(*) FILTER (delay_minutes IS NULL) AS unknown_trips
FROM requested_trips
GROUP BY ALL
