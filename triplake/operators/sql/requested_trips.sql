-- The latest coherent state of each trip in the requests.
SELECT trip_id, operator,
       round(coalesce(date_diff('second', scheduled_arrival, actual_arrival),
                      date_diff('second', scheduled_departure, actual_departure)) / 60, 2)
           AS delay_minutes
FROM gate_verdicts
WHERE outcome = 'ACCEPTED'
  AND (actual_arrival < actual_departure OR scheduled_arrival < scheduled_departure) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY event_timestamp DESC, event_id DESC NULLS LAST, current_station_id DESC,
             train_number DESC NULLS LAST, operator DESC, origin_station_id DESC NULLS LAST,
             destination_station_id DESC NULLS LAST, current_station_name DESC NULLS LAST,
             scheduled_departure DESC NULLS LAST, actual_departure DESC NULLS LAST,
             scheduled_arrival DESC NULLS LAST, actual_arrival DESC NULLS LAST) = 1
