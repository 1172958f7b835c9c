WITH mentions AS (
    SELECT 1 AS kind, current_station_id AS station_id, current_station_name AS spelling
    FROM bronze_events
    UNION ALL SELECT 2, origin_station_id, NULL FROM bronze_events
    UNION ALL SELECT 3, destination_station_id, NULL FROM bronze_events)
SELECT station_id, station_name,
       CASE WHEN station_name IS NULL THEN 'unknown' WHEN count(kind) = 0 THEN 'unused'
            ELSE 'known' END AS finding,
       count(*) FILTER (kind = 1) AS as_current,
       count(*) FILTER (kind = 2) AS as_origin,
       count(*) FILTER (kind = 3) AS as_destination,
       count(*) FILTER (spelling != station_name) AS name_mismatches
FROM mentions
FULL JOIN stations USING (station_id)
WHERE station_id IS NOT NULL
GROUP BY station_id, station_name
