SELECT sequence_number, shard_id, partition_key, arrival_ts, payload,
       octet_length(data)::INTEGER AS data_bytes, event_ts, device_id
FROM {{decoded_messages}}
WHERE temperature IS NULL
