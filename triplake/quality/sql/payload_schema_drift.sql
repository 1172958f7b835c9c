SELECT key_name, json_type,
       key_name IN (SELECT key_name FROM checked_fields) AS in_contract,
       count(*) AS elements,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM element_members
GROUP BY key_name, json_type
