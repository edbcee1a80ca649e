WITH sided AS (
    SELECT DISTINCT device_id, event_ts, temperature,
           CASE WHEN temp_high_alert THEN 'high' WHEN temp_low_alert THEN 'low' ELSE 'normal' END AS side
    FROM {{typed_readings}}
    WHERE event_ts IS NOT NULL AND isfinite(temperature)
), marked AS (
    SELECT *, CASE WHEN side = lag(side) OVER in_order
                    AND event_ts <= lag(event_ts) OVER in_order + INTERVAL 300 SECOND THEN 0 ELSE 1 END AS opens
    FROM sided
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts, temperature)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_ts, temperature) AS episode FROM marked
)
SELECT device_id, side, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_no,
       CASE side WHEN 'high' THEN max(temperature) ELSE min(temperature) END AS peak_temp
FROM numbered
WHERE side <> 'normal'
GROUP BY device_id, side, episode
