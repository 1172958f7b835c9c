SELECT row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, operator)::INT AS rank_no, *
FROM (
    SELECT operator, round(avg(round(100 * delay_minutes))) / 100 AS avg_delay, count(*) AS trips
    FROM stored_trips
    WHERE operator IS NOT NULL
    GROUP BY ALL)
