SELECT * EXCLUDE (st_id, in_alert) FROM {{typed_readings}} JOIN locations USING (l_id)
