-- Every Bronze event with what the business rules say about it.
SELECT * EXCLUDE (layer),
       ingested_at::DATE AS ingest_date,
       CASE WHEN actual_arrival < actual_departure
            THEN 'actual_arrival earlier than actual_departure'
            WHEN scheduled_arrival < scheduled_departure
            THEN 'scheduled_arrival earlier than scheduled_departure' END AS reason_human,
       reason_human IS NULL AS coherent,
       coalesce(date_diff('second', scheduled_arrival, actual_arrival),
                date_diff('second', scheduled_departure, actual_departure)) AS delay_seconds,
       round(delay_seconds / 60, 2) AS delay_minutes,
       delay_minutes > 5 AS is_delayed,
       CASE is_delayed WHEN true THEN 'DELAYED' WHEN false THEN 'ON_TIME' ELSE 'UNKNOWN' END
           AS delay_status,
       event_timestamp::DATE AS trip_date,
       -- Equal for repeats of one event, and greatest for a trip's latest.
       dense_rank() OVER (
           PARTITION BY trip_id
           ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST, current_station_id,
                    train_number NULLS FIRST, operator NULLS FIRST, origin_station_id NULLS FIRST,
                    destination_station_id NULLS FIRST, current_station_name NULLS FIRST,
                    scheduled_departure NULLS FIRST, actual_departure NULLS FIRST,
                    scheduled_arrival NULLS FIRST, actual_arrival NULLS FIRST,
                    passengers_count NULLS FIRST, platform NULLS FIRST) AS recency
FROM timed_records
WHERE layer = 'bronze'
