WITH RECURSIVE
used AS (
    SELECT *
    FROM stored_trips
    WHERE origin_station_id IN (SELECT station_id FROM stations)
      AND destination_station_id IN (SELECT station_id FROM stations)),
links AS (
    SELECT origin_station_id AS a, destination_station_id AS b FROM used
    UNION
    SELECT destination_station_id, origin_station_id FROM used),
reachable AS (
    SELECT station_id, station_id AS other FROM stations
    UNION
    SELECT station_id, b FROM reachable JOIN links ON a = other),
members AS (
    SELECT station_id, min(other) AS network_id, count(*) AS network_stations
    FROM reachable
    GROUP BY ALL),
figures AS (
    SELECT network_id, count(*) AS trips, count(*) FILTER (delay_status = 'ON_TIME') AS on_time
    FROM used
    JOIN members ON station_id = origin_station_id
    GROUP BY ALL)
SELECT members.*, coalesce(trips, 0) AS network_trips,
       round(10000 * on_time / trips) / 100 AS network_on_time_pct
FROM members
LEFT JOIN figures USING (network_id)
