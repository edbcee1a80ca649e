SELECT device_id, date_trunc('minute', event_ts) AS window_start, count(*) AS event_no,
       avg(temperature) AS mean_temp
FROM {{usable_readings}}
GROUP BY device_id, window_start
