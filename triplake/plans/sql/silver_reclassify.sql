SELECT trip_id, trip_date, delay_minutes,
       delay_minutes > 15 AS is_delayed,
       CASE WHEN delay_minutes > 15 THEN 'DELAYED' WHEN delay_minutes <= 15 THEN 'ON_TIME'
            ELSE 'UNKNOWN' END AS delay_status,
       silver_trips.delay_status AS previous_status
FROM silver_trips
