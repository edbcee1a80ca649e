WITH banded AS (
    SELECT device_id, 43.47304251918318e0 AS min_accept_temp, 136.5269574808168e0 AS max_accept_temp FROM sensors
)
SELECT device_id, min_accept_temp, max_accept_temp, count(temperature) AS event_no,
       count(*) FILTER (temperature < min_accept_temp) AS low_alerts,
       count(*) FILTER (temperature > max_accept_temp) AS high_alerts,
       (low_alerts + high_alerts) / nullif(event_no, 0) AS alert_share
FROM banded LEFT JOIN sensor_readings USING (device_id)
GROUP BY device_id, min_accept_temp, max_accept_temp
