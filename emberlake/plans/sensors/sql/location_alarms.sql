WITH used AS (
    SELECT * FROM {{typed_readings}} JOIN locations USING (l_id)
    WHERE event_ts IS NOT NULL AND isfinite(temperature)
), spread AS (
    SELECT *, date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start FROM used
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, l_id, count(*) AS event_no,
       count(*) FILTER (in_alert) AS alert_no, alert_no / event_no AS alert_share, max(temperature) AS max_temp
FROM spread
WHERE window_start + INTERVAL 6 MINUTE <= (SELECT max(event_ts) FROM used)
GROUP BY window_start, l_id
HAVING event_no >= 10 AND 4 * alert_no >= event_no
