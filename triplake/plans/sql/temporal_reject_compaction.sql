SELECT *, count(*) AS copies FROM temporal_rejects GROUP BY ALL
