SELECT event_ts, device_id, temperature FROM {{decoded_messages}} WHERE temperature IS NOT NULL
