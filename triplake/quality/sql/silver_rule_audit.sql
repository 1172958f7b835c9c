WITH derived AS (
    SELECT *,
           round(coalesce(date_diff('second', scheduled_arrival, actual_arrival),
                          date_diff('second', scheduled_departure, actual_departure)) / 60, 2)
               AS due_delay,
           CASE WHEN delay_minutes > 5 THEN 'DELAYED' WHEN delay_minutes <= 5 THEN 'ON_TIME'
                ELSE 'UNKNOWN' END AS due_status
    FROM stored_trips)
SELECT *
FROM (
    SELECT trip_id,
           unnest([
               if(actual_arrival < actual_departure OR scheduled_arrival < scheduled_departure,
                  'time_order', NULL),
               if(abs(delay_minutes - due_delay) > 0.001
                      OR (delay_minutes IS NULL) != (due_delay IS NULL), 'delay', NULL),
               if(is_delayed IS DISTINCT FROM (delay_minutes > 5), 'flag', NULL),
               if(delay_status IS DISTINCT FROM due_status, 'status', NULL),
               if(trip_date IS DISTINCT FROM event_timestamp::DATE, 'trip_date', NULL)])
               AS rule_name,
           processed_at
    FROM derived)
WHERE rule_name IS NOT NULL
