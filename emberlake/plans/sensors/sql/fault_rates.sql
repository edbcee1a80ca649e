WITH distinct_messages AS (
    SELECT DISTINCT device_id, arrival_ts, shard_id, sequence_number, temperature
    FROM {{decoded_messages}}
    WHERE device_id IS NOT NULL
), numbered AS (
    SELECT *, count(temperature) OVER (
        PARTITION BY device_id ORDER BY arrival_ts, shard_id, sequence_number) AS good_so_far
    FROM distinct_messages
), stretches AS (
    SELECT device_id, count(*) AS size, count(*) - count(temperature) AS run
    FROM numbered
    GROUP BY device_id, good_so_far
)
SELECT r.device_id, manufacturer, sum(size)::BIGINT AS messages, sum(run)::BIGINT AS faults,
       faults / messages AS fault_share, max(run) AS longest_fault_run
FROM stretches r
LEFT JOIN sensors s ON s.device_id = r.device_id
LEFT JOIN sensor_types ON st_id = s_st_id
GROUP BY r.device_id, manufacturer
