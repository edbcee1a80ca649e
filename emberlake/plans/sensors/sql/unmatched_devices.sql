SELECT r.device_id,
       CASE WHEN r.device_id IS NULL THEN 'no_device'
            WHEN s.device_id IS NULL THEN 'unknown_device'
            WHEN st_id IS NULL THEN 'unknown_type'
            ELSE 'unknown_location' END AS reason,
       count(*) AS lost_readings, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM {{readings}} r
LEFT JOIN sensors s ON s.device_id = r.device_id
LEFT JOIN sensor_types ON st_id = s_st_id
LEFT JOIN locations l ON l.l_id = s.l_id
WHERE st_id IS NULL OR l.l_id IS NULL
GROUP BY r.device_id, reason
