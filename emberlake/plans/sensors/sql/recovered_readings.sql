SELECT DISTINCT shard_id, sequence_number, event_ts, device_id, temperature_text::DOUBLE AS temperature
FROM {{decoded_messages}} m
WHERE m.temperature IS NULL AND regexp_full_match(temperature_text, '-?[0-9]+(\.[0-9]+)?')
