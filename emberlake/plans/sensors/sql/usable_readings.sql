SELECT * FROM {{readings}}
WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(temperature)
