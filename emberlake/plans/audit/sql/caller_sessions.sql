WITH marked AS (
    SELECT *, event_ts >= lag(event_ts) OVER (PARTITION BY principal_id ORDER BY event_ts)
                          + INTERVAL 1800 SECOND AS opens
    FROM {{records}}
    WHERE principal_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY principal_id ORDER BY event_ts) AS session FROM marked
)
SELECT principal_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS call_count,
       count(error_code) AS error_count, count(*) FILTER (NOT read_only) AS write_count,
       count(DISTINCT event_source) AS service_count, count(DISTINCT source_ip_address) AS address_count
FROM numbered
GROUP BY principal_id, session
