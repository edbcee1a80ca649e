SELECT * FROM {{minute_windows}}
WHERE window_end <= (SELECT max(event_ts) FROM {{enriched_readings}}) - INTERVAL 60 SECOND
