-- Each Bronze event once.
SELECT * EXCLUDE (layer, ingested_at),
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(*) AS copies
FROM timed_records
WHERE layer = 'bronze'
GROUP BY ALL
