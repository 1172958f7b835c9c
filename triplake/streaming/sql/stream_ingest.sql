SELECT request_id, element_no, ingest_date, outcome,
       if(outcome = 'ACCEPTED', trip_id, NULL) AS trip_id,
       if(outcome = 'ACCEPTED', current_station_id, NULL) AS current_station_id,
       if(outcome = 'ACCEPTED', event_timestamp, NULL) AS event_timestamp
FROM gate_verdicts
