SELECT operator,
       CASE WHEN leaving <= 300 THEN 1 WHEN leaving <= 900 THEN 2 WHEN leaving <= 1800 THEN 3
            WHEN leaving > 1800 THEN 4 ELSE 5 END AS departure_band,
       CASE WHEN arriving <= 300 THEN 1 WHEN arriving <= 900 THEN 2 WHEN arriving <= 1800 THEN 3
            WHEN arriving > 1800 THEN 4 ELSE 5 END AS arrival_band,
       count(*) AS trips,
       avg(arriving - leaving) AS avg_gain_seconds
FROM (SELECT operator,
             date_diff('second', scheduled_departure, actual_departure) AS leaving,
             date_diff('second', scheduled_arrival, actual_arrival) AS arriving
      FROM stored_trips)
GROUP BY ALL
