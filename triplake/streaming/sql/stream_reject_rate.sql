WITH windowed AS (
    SELECT request_id,
           time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(received_at)))
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ingest_requests)
SELECT window_start,
       count(DISTINCT request_id) AS requests,
       count(outcome) AS received,
       count(*) FILTER (outcome != 'ACCEPTED') AS rejected,
       round(10000 * rejected / nullif(received, 0)) / 100 AS reject_pct
FROM windowed
LEFT JOIN gate_verdicts USING (request_id)
GROUP BY window_start
