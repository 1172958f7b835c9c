WITH known AS (
    SELECT trip_id,
           arg_max(COLUMNS('^(train_number|operator|origin.*|destination.*|.*_departure|.*_arrival|passengers_count)$'),
                   recency)
    FROM ruled_events
    WHERE coherent
    GROUP BY trip_id
), compared AS (
    SELECT l, k,
           k.scheduled_arrival < k.scheduled_departure AS keep_scheduled,
           k.actual_arrival < k.actual_departure AS keep_actual
    FROM loaded_trips l JOIN known k ON l.trip_id = k.trip_id
)
SELECT l.trip_id, l.current_station_id, l.event_timestamp,
       k.train_number, k.operator, k.origin_station_id, k.destination_station_id,
       if(keep_scheduled, l.scheduled_departure, k.scheduled_departure) AS scheduled_departure,
       if(keep_actual, l.actual_departure, k.actual_departure) AS actual_departure,
       if(keep_scheduled, l.scheduled_arrival, k.scheduled_arrival) AS scheduled_arrival,
       if(keep_actual, l.actual_arrival, k.actual_arrival) AS actual_arrival,
       k.passengers_count,
       (list_count([k.train_number, k.operator, k.origin_station_id, k.destination_station_id])
        - list_count([l.train_number, l.operator, l.origin_station_id, l.destination_station_id])
        + list_count([scheduled_departure, actual_departure, scheduled_arrival, actual_arrival])
        - list_count([l.scheduled_departure, l.actual_departure,
                      l.scheduled_arrival, l.actual_arrival])
        + list_count([k.passengers_count]) - list_count([l.passengers_count]))::INT AS filled_fields,
       round(coalesce(date_diff('second', scheduled_arrival, actual_arrival),
                      date_diff('second', scheduled_departure, actual_departure)) / 60, 2)
           AS delay_minutes,
       CASE delay_minutes > 5 WHEN true THEN 'DELAYED' WHEN false THEN 'ON_TIME' ELSE 'UNKNOWN' END
           AS delay_status,
       l.delay_status AS previous_status
FROM compared
