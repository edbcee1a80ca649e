SELECT * EXCLUDE (arrival_ts) FROM {{enriched_readings}}
