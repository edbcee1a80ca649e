-- The exact counts that the sketches estimate.
WITH calls AS (SELECT *, event_ts::DATE AS call_date FROM {{records}}), days AS (
    SELECT DISTINCT event_source, call_date AS event_date FROM calls
)
SELECT event_source, event_date, count(*) FILTER (call_date = event_date) AS call_count,
       count(DISTINCT principal_id) FILTER (call_date = event_date) AS day_callers,
       count(DISTINCT source_ip_address) FILTER (call_date = event_date) AS day_addresses,
       count(DISTINCT principal_id) AS week_callers, count(DISTINCT source_ip_address) AS week_addresses
FROM days JOIN calls USING (event_source)
WHERE call_date BETWEEN event_date - 6 AND event_date
GROUP BY event_source, event_date
