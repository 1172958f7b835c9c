-- The top-level members of every element that is an object. Of a repeated key the last counts.
SELECT request_id, element_no, received_at, member.key AS key_name,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       member.value ->> '$' AS text
FROM (SELECT * FROM request_elements WHERE json_type(element) = 'OBJECT'),
     json_each(element) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, element_no, key_name)
