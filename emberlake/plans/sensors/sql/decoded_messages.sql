-- Envelopes with their payload as text and its three typed fields.
WITH texts AS (
    SELECT * REPLACE (arrival_ts AT TIME ZONE 'UTC' AS arrival_ts),
           coalesce(try(decode(data)), array_to_string(list_transform(
               regexp_extract_all(hex(data), '[CD].[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'),
               lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS payload
    FROM sensor_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object FROM texts
), members AS (
    SELECT *, object ->> 'timestamp' AS time_text, object ->> 'temperature' AS temperature_text FROM objects
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(time_text AS TIMESTAMP)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts,
       CASE WHEN json_type(object, 'deviceId') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'deviceId' AS INTEGER) END AS device_id,
       CASE WHEN json_type(object, 'temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR temperature_text IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
            THEN try_cast(temperature_text AS DOUBLE) END AS temperature
FROM members
