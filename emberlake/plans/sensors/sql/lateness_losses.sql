WITH judged AS (
    SELECT device_id, date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
           max(event_ts) OVER (ORDER BY date_trunc('minute', arrival_ts)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS frontier
    FROM {{readings}}
    WHERE event_ts IS NOT NULL
), losses AS (
    SELECT delay_seconds, (SELECT count(*) FROM judged) AS readings,
           count(window_end) AS lost_readings, count(DISTINCT device_id) AS affected_devices
    FROM (VALUES (0), (60), (300), (900), (3600), (86400)) delays(delay_seconds)
    LEFT JOIN judged ON window_end <= frontier - to_seconds(delay_seconds)
    GROUP BY delay_seconds
)
SELECT delay_seconds, readings, lost_readings, lost_readings / nullif(readings, 0) AS lost_share, affected_devices
FROM losses
