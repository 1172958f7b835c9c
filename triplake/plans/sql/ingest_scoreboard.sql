SELECT request_id,
       count(outcome) AS received,
       count(*) FILTER (outcome = 'ACCEPTED') AS accepted,
       count(*) FILTER (outcome != 'ACCEPTED') AS rejected
FROM ingest_requests
LEFT JOIN gate_verdicts USING (request_id)
GROUP BY ALL
