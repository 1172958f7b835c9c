WITH cells AS (
    SELECT *
    FROM (SELECT make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
                 COLUMNS(* EXCLUDE (ingested_at))::VARCHAR
          FROM bronze_events)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (ingest_date)))))
SELECT ingest_date, field_name,
       count(*) AS total_rows,
       count(*) - count(text) AS null_values,
       count(*) FILTER (regexp_full_match(text, '[\pZ\t-\r\x1c-\x1f\x85]*')) AS blank_values,
       count(text) FILTER (
           regexp_matches(field_name, 'timestamp|departure|arrival')
           AND (try_cast(text[:10] AS DATE) >= DATE '0001-01-01'
                AND regexp_full_match(
                    text,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                    '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')) IS NOT TRUE) AS unreadable_values,
       count(DISTINCT text) AS distinct_values
FROM cells
GROUP BY ALL
