SELECT shard_id, sequence_number, payload, event_ts, device_id, temperature FROM {{decoded_messages}}
