WITH dated AS (
    SELECT *, make_timestamp(epoch_us(rejected_at))::DATE AS reject_date,
           count(*) OVER (PARTITION BY reject_date) AS day_total
    FROM schema_rejects),
entries AS (SELECT *, unnest(if(len(errors) > 0, errors, [NULL])) AS entry FROM dated)
SELECT reject_date, reason_code, entry.loc[1] AS field_name, entry.type AS error_type,
       count(DISTINCT reject_id) AS envelopes,
       round(10000 * count(DISTINCT reject_id) / max(day_total)) / 100 AS share_pct
FROM entries
GROUP BY ALL
