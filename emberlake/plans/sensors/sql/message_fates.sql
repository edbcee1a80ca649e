WITH judged AS (
    SELECT arrival_ts, event_ts,
           CASE WHEN temperature IS NULL THEN 'rejected'
                WHEN m.device_id IS NULL THEN 'no_device'
                WHEN s.device_id IS NULL THEN 'unknown_device'
                WHEN st_id IS NULL THEN 'unknown_type'
                WHEN l.l_id IS NULL THEN 'unknown_location'
                WHEN event_ts IS NULL THEN 'no_time' END AS loss
    FROM {{decoded_messages}} m
    LEFT JOIN sensors s ON s.device_id = m.device_id
    LEFT JOIN sensor_types ON st_id = s_st_id
    LEFT JOIN locations l ON l.l_id = s.l_id
), fates AS (
    SELECT date_trunc('hour', arrival_ts) AS hour_start,
           CASE WHEN loss IS NOT NULL THEN loss
                WHEN date_trunc('minute', event_ts) + INTERVAL 120 SECOND
                     <= (SELECT max(event_ts) FROM judged WHERE loss IS NULL) THEN 'gold'
                ELSE 'open_window' END AS fate
    FROM judged
)
SELECT hour_start, fate, count(*) AS messages FROM fates GROUP BY hour_start, fate
