SELECT * EXCLUDE (first_ingested_at, last_ingested_at, copies) FROM unique_events
