WITH sized AS (
    SELECT shard_id, arrival_ts AT TIME ZONE 'UTC' AS arrived, coalesce(octet_length(data), 0) AS size
    FROM sensor_messages
), rated AS (
    SELECT *, count(*) OVER same_second AS message_rate, sum(size) OVER same_second AS byte_rate
    FROM sized
    WINDOW same_second AS (PARTITION BY shard_id, date_trunc('second', arrived))
)
SELECT shard_id, date_trunc('hour', arrived) AS hour_start, count(*) AS messages, sum(size)::BIGINT AS data_bytes,
       max(message_rate) AS peak_messages_per_second, max(byte_rate)::BIGINT AS peak_bytes_per_second
FROM rated
GROUP BY shard_id, hour_start
