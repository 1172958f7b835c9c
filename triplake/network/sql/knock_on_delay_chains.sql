WITH RECURSIVE
late AS (
    SELECT *
    FROM stored_trips
    WHERE delay_status = 'DELAYED' AND actual_arrival > actual_departure),
causes AS (
    SELECT b.trip_id, a.trip_id AS cause_trip_id
    FROM late b
    LEFT JOIN late a
           ON a.operator = b.operator AND a.destination_station_id = b.origin_station_id
          AND a.actual_arrival <= b.actual_departure
          AND a.actual_arrival >= b.actual_departure - INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY b.trip_id ORDER BY a.actual_arrival DESC, a.trip_id) = 1),
chains AS (
    SELECT *, trip_id AS root_trip_id, 0 AS depth FROM causes WHERE cause_trip_id IS NULL
    UNION ALL
    SELECT causes.*, root_trip_id, depth + 1
    FROM causes
    JOIN chains ON chains.trip_id = causes.cause_trip_id)
SELECT * FROM chains
