WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY source_ip_address ORDER BY event_ts)
                         + INTERVAL 60 SECOND AS opens,
           event_id IS NULL
           OR row_number() OVER (PARTITION BY source_ip_address, event_ts, event_id) = 1 AS is_call
    FROM {{records}}
    WHERE error_code IN ('AccessDenied', 'LoginFailed') AND source_ip_address IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip_address ORDER BY event_ts) AS burst FROM marked
)
SELECT source_ip_address, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) FILTER (is_call) AS call_count, count(DISTINCT event_name) AS action_count,
       count(DISTINCT principal_id) AS caller_count
FROM numbered
GROUP BY source_ip_address, burst
HAVING call_count >= 5
