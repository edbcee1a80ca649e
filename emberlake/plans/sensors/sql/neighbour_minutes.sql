-- Each device's minute mean beside that of every other device at its location.
WITH minutes AS (SELECT * FROM {{minute_means}} JOIN sensors USING (device_id))
SELECT a.l_id, a.window_start, a.device_id AS device_a, b.device_id AS device_b,
       a.mean_temp AS temp_a, b.mean_temp AS temp_b
FROM minutes a
JOIN minutes b ON a.l_id = b.l_id AND a.window_start = b.window_start AND a.device_id <> b.device_id
