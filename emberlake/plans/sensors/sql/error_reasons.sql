WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY partition_key) AS sent,
           CASE WHEN coalesce(octet_length(data), 0) = 0 THEN 'empty'
                WHEN object IS NULL THEN 'not_object'
                WHEN temperature_text IS NULL THEN 'no_temperature'
                WHEN temperature_text = 'ERROR' THEN 'sensor_error'
                ELSE 'wrong_type' END AS reason
    FROM {{decoded_messages}}
)
SELECT partition_key, reason, count(*) AS messages, count(*) / max(sent) AS gateway_share,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM judged
WHERE temperature IS NULL
GROUP BY partition_key, reason
