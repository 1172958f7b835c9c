-- Silver with each trip's official delay band.
SELECT *,
       CASE WHEN delay_minutes <= 5 THEN '1) 0-5 min (on time)'
            WHEN delay_minutes <= 15 THEN '2) 5-15 min'
            WHEN delay_minutes <= 30 THEN '3) 15-30 min'
            WHEN delay_minutes > 30 THEN '4) 30+ min'
            ELSE '5) unknown' END AS bucket
FROM stored_trips
