WITH points AS (
    SELECT device_id, temperature AS y,
           (epoch_us(event_ts) - max(epoch_us(event_ts)) OVER (PARTITION BY device_id)) / 1e6 AS x
    FROM {{usable_readings}}
    WHERE abs(epoch_us(event_ts) - epoch_us(arrival_ts)) <= 604800000000
), lines AS (
    SELECT device_id, count(*) AS event_no, regr_slope(y, x) AS slope, regr_intercept(y, x) AS fitted_last
    FROM points
    GROUP BY device_id
    HAVING count(*) >= 10 AND min(x) <= -3600
)
SELECT device_id, event_no, slope * 86400 AS slope_per_day, fitted_last,
       sqrt(avg(pow(y - fitted_last - slope * x, 2))) AS rmse
FROM lines JOIN points USING (device_id)
GROUP BY device_id, event_no, slope, fitted_last
