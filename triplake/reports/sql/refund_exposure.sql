SELECT operator, date_trunc('month', trip_date)::DATE AS month_start, bucket,
       count(*) AS trips,
       count(*) FILTER (passengers_count IS NULL) AS uncounted_trips,
       coalesce(sum(passengers_count), 0)::DECIMAL(38, 0) AS passengers,
       coalesce(sum(passengers_count * round(100 * delay_minutes)::HUGEINT), 0) / 100
           AS passenger_minutes
FROM banded_trips
WHERE delay_minutes > 5
GROUP BY ALL
