WITH used AS (
    SELECT * FROM {{decoded_messages}} WHERE event_ts IS NOT NULL AND device_id IS NOT NULL
), faults AS (
    SELECT shard_id, sequence_number, device_id, event_ts AS fault_ts
    FROM used
    WHERE temperature IS NULL AND event_ts <= (SELECT max(event_ts) FROM used) - INTERVAL 60 SECOND
), good AS (
    SELECT device_id, event_ts, max(temperature) AS temperature
    FROM used
    WHERE isfinite(temperature)
    GROUP BY device_id, event_ts
)
SELECT f.*, CASE WHEN g.event_ts >= fault_ts - INTERVAL 300 SECOND THEN g.event_ts END AS good_ts,
       CASE WHEN good_ts IS NOT NULL THEN g.temperature END AS good_temp
FROM faults f ASOF LEFT JOIN good g ON f.device_id = g.device_id AND f.fault_ts >= g.event_ts
