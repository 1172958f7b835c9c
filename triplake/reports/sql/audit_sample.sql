SELECT trip_id, operator, delay_status, delay_minutes,
       count(*) OVER stratum AS stratum_trips,
       stratum_trips / least(stratum_trips, 20) AS weight
FROM stored_trips
WINDOW stratum AS (PARTITION BY operator, delay_status)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit-1:' || trip_id)) <= 20
