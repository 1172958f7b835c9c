-- Bronze events and temporal rejects, with their time text read as instants.
SELECT * EXCLUDE (times) REPLACE (
    times[1] AS event_timestamp,
    times[2] AS scheduled_departure,
    times[3] AS actual_departure,
    times[4] AS scheduled_arrival,
    times[5] AS actual_arrival,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM (
    SELECT *, [
        try_cast(p.day || ' 00:00' AS TIMESTAMP)
            + to_minutes(60 * ('0' || p.hh)::INT + ('0' || p.mm)::INT)
            + to_microseconds((p.ss || rpad(p.fraction, 6, '0'))::BIGINT)
            - to_minutes(60 * (p.sign || '0' || p.zh)::INT + (p.sign || '0' || p.zm)::INT)
        FOR p IN [
            regexp_extract(
                if(text LIKE '0000%', '', text),
                '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
                ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zh', 'zm'])
            FOR text IN [event_timestamp, scheduled_departure, actual_departure,
                         scheduled_arrival, actual_arrival]]] AS times
    FROM (SELECT 'bronze' AS layer, * FROM bronze_events
          UNION ALL BY NAME
          SELECT 'rejects' AS layer, * EXCLUDE (reason_code, reason_human) FROM temporal_rejects))
