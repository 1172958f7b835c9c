WITH kept AS (
    SELECT *
    FROM ruled_events
    WHERE coherent AND event_timestamp IS NOT NULL AND delay_seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, event_timestamp ORDER BY recency DESC) = 1),
steps AS (
    SELECT lag(current_station_id) OVER sent AS from_station_id,
           current_station_id AS to_station_id,
           delay_seconds - lag(delay_seconds) OVER sent AS gain
    FROM kept
    WINDOW sent AS (PARTITION BY trip_id ORDER BY event_timestamp))
SELECT from_station_id, to_station_id,
       count(*) AS passages,
       count(*) FILTER (gain > 0) AS worsened,
       avg(gain) AS avg_gain_seconds,
       max(gain) AS max_gain_seconds
FROM steps
WHERE from_station_id != to_station_id
GROUP BY ALL
