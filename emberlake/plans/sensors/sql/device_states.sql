SELECT device_id, event_ts, temperature, count(*) OVER (PARTITION BY device_id) AS event_no,
       CASE WHEN st_id IS NULL THEN 'unknown'
            WHEN temperature > max_accept_temp THEN 'high'
            WHEN temperature < min_accept_temp THEN 'low'
            ELSE 'normal' END AS status
FROM {{usable_readings}}
LEFT JOIN sensors USING (device_id)
LEFT JOIN sensor_types ON st_id = s_st_id
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, arrival_ts DESC, temperature DESC) = 1
