WITH arrivals AS (
    SELECT device_id, arrival_ts,
           epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY device_id ORDER BY arrival_ts) AS gap
    FROM (SELECT DISTINCT device_id, arrival_ts FROM {{readings}})
)
SELECT device_id, l_id, max(arrival_ts) AS last_arrival, max(gap) / 1e6 AS longest_gap_seconds,
       count(DISTINCT date_trunc('minute', arrival_ts)) AS active_minutes,
       CASE WHEN last_arrival IS NULL THEN 'never'
            WHEN last_arrival + INTERVAL 24 HOUR < (SELECT max(arrival_ts) FROM {{readings}}) THEN 'silent'
            ELSE 'active' END AS status
FROM sensors LEFT JOIN arrivals USING (device_id)
GROUP BY device_id, l_id
