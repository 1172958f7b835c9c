WITH guarded AS (
    SELECT *,
           if(outcome = 'ACCEPTED'
                  AND (actual_arrival < actual_departure
                       OR scheduled_arrival < scheduled_departure),
              'INCOHERENT', outcome) AS fate
    FROM gate_verdicts),
placed AS (
    SELECT request_id, fate,
           row_number() OVER (PARTITION BY fate, trip_id ORDER BY event_timestamp DESC, received_at)
               AS place
    FROM guarded)
SELECT make_timestamp(epoch_us(received_at))::DATE AS ingest_date,
       count(DISTINCT request_id) AS requests,
       count(fate) AS received,
       count(*) FILTER (fate = 'MALFORMED_PAYLOAD') AS malformed,
       count(*) FILTER (fate = 'SCHEMA_VALIDATION_FAILED') AS schema_failed,
       count(*) FILTER (fate = 'INCOHERENT') AS temporal_rejected,
       count(*) FILTER (fate = 'ACCEPTED' AND place > 1) AS superseded,
       count(*) FILTER (fate = 'ACCEPTED' AND place = 1) AS kept
FROM ingest_requests
LEFT JOIN placed USING (request_id)
GROUP BY ALL
