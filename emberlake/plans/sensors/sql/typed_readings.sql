-- Readings of sensors with a known type, judged against its limits.
SELECT r.*, s.l_id, t.*,
       temperature > max_accept_temp AS temp_high_alert,
       temperature < min_accept_temp AS temp_low_alert,
       temp_high_alert OR temp_low_alert AS in_alert
FROM {{readings}} r
JOIN sensors s USING (device_id)
JOIN sensor_types t ON t.st_id = s.s_st_id
