WITH runs AS (SELECT * FROM stored_trips WHERE actual_arrival > actual_departure),
moments AS (SELECT actual_departure AS moment, count(*) AS leaving FROM runs GROUP BY ALL),
loads AS (
    SELECT moment, leaving, count(*) AS underway,
           count(*) FILTER (delay_status = 'DELAYED') AS delayed
    FROM moments
    JOIN runs ON actual_departure <= moment AND moment < actual_arrival
    GROUP BY ALL)
SELECT date_trunc('hour', moment) AS hour_start,
       sum(leaving) OVER (PARTITION BY hour_start)::BIGINT AS departures,
       underway AS peak_underway, moment AS peak_at, delayed AS delayed_at_peak
FROM loads
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY underway DESC, moment) = 1
