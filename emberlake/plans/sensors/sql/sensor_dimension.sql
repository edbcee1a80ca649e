SELECT device_id, s.l_id, sensor_type, manufacturer, min_accept_temp, max_accept_temp, name, city
FROM sensors s
JOIN sensor_types ON st_id = s_st_id
LEFT JOIN locations l ON l.l_id = s.l_id
