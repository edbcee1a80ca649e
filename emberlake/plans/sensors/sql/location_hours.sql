WITH judged AS (
    SELECT *, date_trunc('hour', event_ts) AS hour_start,
           count(*) FILTER (in_alert) OVER (PARTITION BY device_id, date_trunc('hour', event_ts)) AS device_alerts
    FROM {{typed_readings}} JOIN locations USING (l_id)
    WHERE event_ts IS NOT NULL AND isfinite(temperature)
)
SELECT l_id, hour_start, name, city, latitude, longitude, count(DISTINCT device_id) AS device_count,
       count(*) AS event_no, count(*) FILTER (in_alert) AS alert_no, alert_no / event_no AS alert_share,
       avg(temperature) AS mean_temp, max(temperature) AS max_temp,
       first(device_id ORDER BY device_alerts DESC, device_id) FILTER (device_alerts > 0) AS worst_device
FROM judged
GROUP BY l_id, hour_start, name, city, latitude, longitude
