SELECT principal_id, event_source, event_name, event_id, event_ts,
       max(event_ts) FILTER (error_code = 'AccessDenied') OVER last_hour AS denied_ts
FROM {{records}}
WHERE principal_id IS NOT NULL AND event_source IS NOT NULL AND event_name IS NOT NULL AND event_ts IS NOT NULL
WINDOW last_hour AS (PARTITION BY principal_id, event_source, event_name ORDER BY event_ts
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
QUALIFY error_code IS NULL AND denied_ts IS NOT NULL
