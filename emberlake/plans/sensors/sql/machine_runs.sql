WITH marked AS (
    SELECT *, event_ts >= lag(event_ts) OVER (PARTITION BY l_id ORDER BY event_ts) + INTERVAL 3 MINUTE AS opens
    FROM {{typed_readings}}
    WHERE l_id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(temperature)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY l_id ORDER BY event_ts) AS run FROM marked
)
SELECT l_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(DISTINCT device_id) AS device_count,
       count(*) AS event_no, count(*) FILTER (in_alert) AS alert_no, alert_no / event_no AS alert_share,
       avg(temperature) AS mean_temp, max(temperature) AS max_temp
FROM numbered
GROUP BY l_id, run
