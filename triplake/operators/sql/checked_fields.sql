-- Each contract field of each object, with its typed value and its error, if any.
WITH expected AS (
    SELECT request_id, element_no, unnest(range(15)) AS field_no,
           unnest(['trip_id', 'current_station_id', 'event_timestamp', 'event_id', 'train_number',
                   'operator', 'origin_station_id', 'destination_station_id',
                   'current_station_name', 'scheduled_departure', 'actual_departure',
                   'scheduled_arrival', 'actual_arrival', 'passengers_count', 'platform'])
               AS key_name
    FROM request_elements
    WHERE json_type(element) = 'OBJECT'),
spelled AS (
    SELECT *,
           regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
               AS stripped,
           CASE WHEN json_type = 'number' OR regexp_full_match(text, '\d+')
                THEN try_cast(text AS DECIMAL(30, 9)) END AS number,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
               '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zh', 'zm']) AS p
    FROM expected
    LEFT JOIN element_members USING (request_id, element_no, key_name))
SELECT request_id, element_no, field_no, key_name,
       if(field_no < 2, stripped, text) AS word,
       coalesce(
           try_cast(p.day || ' 00:00' AS TIMESTAMP)
               + to_minutes(60 * ('0' || p.hh)::INT + ('0' || p.mm)::INT)
               + to_microseconds((p.ss || rpad(p.fraction, 6, '0'))::BIGINT)
               - to_minutes(60 * (p.sign || '0' || p.zh)::INT + (p.sign || '0' || p.zm)::INT),
           CASE WHEN abs(number) < 1e15
                THEN make_timestamp(floor(number * if(abs(number) > 2e10, 1000, 1000000))::BIGINT)
           END) AS instant,
       CASE WHEN json_type = 'boolean' THEN (text = 'true')::BIGINT
            WHEN number % 1 = 0 THEN try_cast(number AS BIGINT) END AS amount,
       CASE WHEN json_type IS NULL THEN if(field_no < 3, 'missing', NULL)
            WHEN json_type = 'null' THEN if(field_no < 3 OR key_name = 'operator', 'null', NULL)
            WHEN regexp_matches(key_name, 'timestamp|departure|arrival')
            THEN if(year(instant) BETWEEN 1 AND 9999, NULL, 'bad_time')
            WHEN key_name = 'passengers_count'
            THEN CASE WHEN amount >= 0 THEN NULL
                      WHEN amount < 0 OR regexp_full_match(text, '-?\d+') THEN 'out_of_range'
                      ELSE 'bad_integer' END
            WHEN json_type != 'string' THEN 'not_text'
            WHEN field_no < 2 AND stripped = '' THEN 'blank' END AS error_type
FROM spelled
