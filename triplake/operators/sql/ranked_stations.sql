-- Stations by the mean delay of their trips.
SELECT row_number() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST, current_station_id)::INT
           AS rank_no,
       *
FROM (
    SELECT current_station_id,
           min(current_station_name) AS station_name,
           count(*) AS trips,
           round(avg(round(100 * delay_minutes))) / 100 AS avg_delay_minutes,
           count(*) FILTER (delay_status = 'DELAYED') AS delayed
    FROM stored_trips
    GROUP BY ALL)
