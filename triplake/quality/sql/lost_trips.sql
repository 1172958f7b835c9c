WITH last_ids AS (
    SELECT member.type, member.value ->> '$' AS sent
    FROM (SELECT * FROM schema_rejects WHERE json_valid(original_payload)),
         json_each(original_payload) AS member
    WHERE member.key = 'trip_id'
    QUALIFY row_number() OVER (PARTITION BY reject_id ORDER BY member.id DESC) = 1),
refused AS (
    SELECT regexp_replace(sent, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS trip_id
    FROM last_ids
    WHERE type = 'VARCHAR' AND trip_id != '')
SELECT trip_id,
       count(*) FILTER (gate = 1) AS schema_rejected,
       count(*) FILTER (gate = 2) AS temporal_rejected,
       count(*) FILTER (gate = 3) AS bronze_incoherent
FROM (SELECT trip_id, 1 AS gate FROM refused
      UNION ALL SELECT trip_id, 2 FROM temporal_rejects
      UNION ALL SELECT trip_id, 3 FROM ruled_events WHERE NOT coherent)
ANTI JOIN merged_trips USING (trip_id)
GROUP BY ALL
