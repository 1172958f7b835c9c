SELECT scope, operator, trips,
       delays[(50 * trips + 99) // 100] AS p50,
       delays[(90 * trips + 99) // 100] AS p90,
       delays[(95 * trips + 99) // 100] AS p95,
       delays[(99 * trips + 99) // 100] AS p99
FROM (
    SELECT if(grouping(operator) = 0, 'operator', 'all') AS scope, operator, count(*) AS trips,
           list(delay_minutes ORDER BY delay_minutes) AS delays
    FROM stored_trips
    WHERE delay_minutes IS NOT NULL
    GROUP BY ROLLUP (operator))
WHERE trips > 0
