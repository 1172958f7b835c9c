WITH RECURSIVE
usable AS (
    SELECT *, scheduled_departure::DATE AS travel_date
    FROM stored_trips
    WHERE origin_station_id IS NOT NULL AND destination_station_id IS NOT NULL
      AND scheduled_arrival > scheduled_departure AND actual_arrival > actual_departure),
hub AS (SELECT origin_station_id FROM usable GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
legs AS (
    SELECT travel_date, origin_station_id, destination_station_id,
           unnest([true, false]) AS planned,
           unnest([scheduled_departure, actual_departure]) AS departure,
           unnest([scheduled_arrival, actual_arrival]) AS arrival
    FROM usable),
ridden AS (
    SELECT * FROM legs WHERE origin_station_id = (SELECT * FROM hub)
    UNION
    SELECT legs.*
    FROM ridden
    JOIN legs ON legs.travel_date = ridden.travel_date AND legs.planned = ridden.planned
             AND legs.origin_station_id = ridden.destination_station_id
             AND legs.departure >= ridden.arrival)
SELECT travel_date, destination_station_id AS station_id,
       min(arrival) FILTER (planned) AS planned_arrival,
       min(arrival) FILTER (NOT planned) AS achieved_arrival
FROM ridden
WHERE destination_station_id != (SELECT * FROM hub)
GROUP BY ALL
