SELECT DISTINCT device_id, event_ts, temperature
FROM {{readings}}
WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
