SELECT t.st_id, t.sensor_type, count(temperature) AS event_no,
       quantile_cont(temperature, 0.01) AS fitted_min, quantile_cont(temperature, 0.99) AS fitted_max
FROM sensor_types t
LEFT JOIN {{typed_readings}} r ON r.st_id = t.st_id AND isfinite(temperature)
GROUP BY t.st_id, t.sensor_type
