WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts, temperature)
            - row_number() OVER (PARTITION BY device_id, temperature ORDER BY event_ts) AS run
    FROM (SELECT DISTINCT device_id, event_ts, temperature FROM {{usable_readings}})
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, temperature, count(*) AS event_no
FROM numbered
GROUP BY device_id, temperature, run
HAVING count(*) >= 5
