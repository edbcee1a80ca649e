WITH actions AS (
    SELECT date_trunc('minute', event_ts) AS window_start, device_id,
           CASE count_if(arrival_ts > date_trunc('minute', event_ts) + INTERVAL 120 SECOND)
                WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM {{enriched_readings}}
    GROUP BY window_start, device_id
)
SELECT window_start, device_id, mean_temp, event_no, alert_no, alert_share, merge_action
FROM {{minute_windows}} JOIN actions USING (window_start, device_id)
