SELECT device_id, count(*) AS event_no, avg(temperature) AS mean_temp, stddev_pop(temperature) AS sd_temp
FROM sensor_readings
WHERE device_id IS NOT NULL AND isfinite(temperature)
GROUP BY device_id
HAVING count(*) >= 10
