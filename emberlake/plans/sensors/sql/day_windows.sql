SELECT date_trunc('day', event_ts)::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end,
       device_id, name, latitude, longitude,
       avg(temperature) AS mean_temp, count(*) AS event_no,
       sum((temp_high_alert OR temp_low_alert)::INTEGER)::BIGINT AS alert_no, alert_no / event_no AS alert_share
FROM {{enriched_readings}}
WHERE event_ts IS NOT NULL
GROUP BY window_start, device_id, name, latitude, longitude
