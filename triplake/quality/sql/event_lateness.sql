WITH reports AS (
    SELECT operator,
           date_diff('second', event_timestamp, ingested_at) AS seconds,
           event_timestamp < max(event_timestamp) OVER (
               PARTITION BY trip_id ORDER BY epoch_us(ingested_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM ruled_events
    WHERE event_timestamp IS NOT NULL)
SELECT operator,
       count(*) AS reports,
       count(*) FILTER (overtaken) AS out_of_order,
       count(*) FILTER (seconds < 0) AS clock_ahead,
       count(*) FILTER (seconds > 3600) AS over_hour,
       count(*) FILTER (seconds > 86400) AS over_day,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag_seconds,
       list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_lag_seconds
FROM reports
GROUP BY operator
