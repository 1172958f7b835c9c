SELECT lookup_id, s.trip_id IS NOT NULL AS found, l.trip_id, s.* EXCLUDE (trip_id)
FROM trip_lookups l
LEFT JOIN stored_trips s ON s.trip_id = l.trip_id
