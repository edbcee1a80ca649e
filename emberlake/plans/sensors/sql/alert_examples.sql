-- Each minute of a device that is followed by another, and whether either has an alert.
WITH minutes AS (
    SELECT device_id, date_trunc('minute', event_ts) AS window_start, count(*) FILTER (in_alert) > 0 AS alerted
    FROM {{typed_readings}}
    WHERE isfinite(temperature)
    GROUP BY device_id, window_start
)
SELECT this.device_id, this.window_start, this.alerted AS alert_now, following.alerted AS alert_next
FROM minutes this
JOIN minutes following
  ON following.device_id = this.device_id AND following.window_start = this.window_start + INTERVAL 1 MINUTE
