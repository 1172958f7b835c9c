SELECT * EXCLUDE (request_id, element_no, received_at, ingest_date, outcome), ingest_date
FROM gate_verdicts
WHERE outcome = 'ACCEPTED'
