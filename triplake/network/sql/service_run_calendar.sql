WITH runs AS (
    SELECT operator, train_number, scheduled_departure::DATE AS run_date, count(*) AS trips,
           count(actual_departure) + count(actual_arrival) > 0 AS departed
    FROM stored_trips
    WHERE train_number IS NOT NULL AND scheduled_departure IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT operator, train_number,
           unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM runs
    GROUP BY operator, train_number
)
SELECT spans.operator, spans.train_number, spans.run_date,
       (count(*) OVER weekdays)::INT AS possible_days,
       (count(runs.trips) OVER weekdays)::INT AS listed_days,
       coalesce(runs.trips, 0) AS trips,
       CASE departed WHEN true THEN 'ran' WHEN false THEN 'not_departed' ELSE 'missing' END
           AS outcome
FROM spans
LEFT JOIN runs ON spans.operator IS NOT DISTINCT FROM runs.operator
              AND spans.train_number = runs.train_number AND spans.run_date = runs.run_date
WINDOW weekdays AS (PARTITION BY spans.operator, spans.train_number, isodow(spans.run_date))
QUALIFY listed_days >= 3 AND 2 * listed_days > possible_days
