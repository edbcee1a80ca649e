WITH times AS (SELECT DISTINCT device_id, event_ts AS last_ts FROM {{distinct_readings}})
SELECT device_id, last_ts, last_ts + INTERVAL 600 SECOND AS offline_ts
FROM times
QUALIFY coalesce(lead(last_ts) OVER (PARTITION BY device_id ORDER BY last_ts) > offline_ts, true)
    AND offline_ts <= date_trunc('millisecond', max(last_ts) OVER ()) - INTERVAL 60 SECOND
