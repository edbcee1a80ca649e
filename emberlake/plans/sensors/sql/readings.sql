-- The landed readings with their times in UTC.
SELECT device_id, event_ts AT TIME ZONE 'UTC' AS event_ts, temperature,
       arrival_ts AT TIME ZONE 'UTC' AS arrival_ts
FROM sensor_readings
