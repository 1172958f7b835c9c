-- One row per element of each request.
SELECT request_id,
       make_timestamp(epoch_us(received_at)) AS received_at,
       if(is_list, NULL, body) AS whole_body,
       (generate_subscripts(items, 1) - 1)::INT AS element_no,
       unnest(items) AS element
FROM (
    SELECT *,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           json_type(document) = 'ARRAY' AS is_list,
           if(is_list, json_extract(document, '$[*]'), [document]) AS items
    FROM ingest_requests)
