WITH repaired AS (
    SELECT * REPLACE (
        if(planned_swap, scheduled_arrival, scheduled_departure) AS scheduled_departure,
        if(planned_swap, scheduled_departure, scheduled_arrival) AS scheduled_arrival,
        if(actual_swap, actual_arrival, actual_departure) AS actual_departure,
        if(actual_swap, actual_departure, actual_arrival) AS actual_arrival)
    FROM (SELECT *, scheduled_arrival < scheduled_departure AS planned_swap,
                 actual_arrival < actual_departure AS actual_swap
          FROM timed_records
          WHERE layer = 'rejects')),
latest AS (
    SELECT *,
           round(coalesce(date_diff('second', scheduled_arrival, actual_arrival),
                          date_diff('second', scheduled_departure, actual_departure)) / 60, 2)
               AS delay
    FROM repaired
    QUALIFY row_number() OVER (
        PARTITION BY trip_id
        ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, current_station_id DESC,
                 train_number DESC NULLS LAST, operator DESC NULLS LAST,
                 origin_station_id DESC NULLS LAST, destination_station_id DESC NULLS LAST,
                 current_station_name DESC NULLS LAST, scheduled_departure DESC NULLS LAST,
                 actual_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST,
                 actual_arrival DESC NULLS LAST) = 1)
SELECT e.trip_id, if(s.trip_id IS NULL, 'insert', 'update') AS change_type, e.event_timestamp,
       e.scheduled_departure, e.actual_departure, e.scheduled_arrival, e.actual_arrival,
       delay AS delay_minutes,
       CASE WHEN delay > 5 THEN 'DELAYED' WHEN delay <= 5 THEN 'ON_TIME' ELSE 'UNKNOWN' END
           AS delay_status
FROM latest e
LEFT JOIN stored_trips s ON s.trip_id = e.trip_id
WHERE s.trip_id IS NULL OR e.event_timestamp > coalesce(s.event_timestamp, '-infinity')
