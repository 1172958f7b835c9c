WITH nights AS (SELECT DISTINCT ingest_date AS report_date FROM ruled_events),
states AS (
    SELECT report_date, trip_id, arg_max(delay_status, recency) AS status,
           lag(status) OVER (PARTITION BY trip_id ORDER BY report_date) AS earlier_status
    FROM nights
    JOIN ruled_events ON coherent AND ingest_date <= report_date
    GROUP BY report_date, trip_id)
SELECT report_date,
       count(status) AS total_trips,
       count(*) FILTER (status = 'DELAYED') AS delayed_trips,
       count(*) FILTER (status = 'ON_TIME') AS on_time_trips,
       count(*) FILTER (status = 'UNKNOWN') AS unknown_trips,
       count(*) FILTER (status != earlier_status) AS restated_trips
FROM nights
LEFT JOIN states USING (report_date)
GROUP BY ALL
