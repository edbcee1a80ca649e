WITH silver AS {{enriched_messages}}
SELECT date_trunc('minute', event_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       device_id, name, latitude, longitude,
       avg(temperature) AS mean_temp, count(*) AS event_no,
       sum(in_alert::INTEGER)::BIGINT AS alert_no, alert_no / event_no AS alert_share
FROM silver
WHERE date_trunc('minute', event_ts) + INTERVAL 120 SECOND <= (SELECT max(event_ts) FROM silver)
GROUP BY window_start, device_id, name, latitude, longitude
