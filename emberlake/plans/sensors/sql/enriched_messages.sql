-- The bus messages that can reach a window, with their location and alert state.
SELECT m.arrival_ts, event_ts, m.device_id, temperature, name, latitude, longitude,
       temperature > max_accept_temp OR temperature < min_accept_temp AS in_alert
FROM {{decoded_messages}} m
JOIN sensors s ON s.device_id = m.device_id
JOIN sensor_types ON st_id = s_st_id
JOIN locations USING (l_id)
WHERE temperature IS NOT NULL AND event_ts IS NOT NULL
