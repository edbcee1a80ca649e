SELECT device_id, event_ts, temperature,
       count(*) OVER baseline AS baseline_count, avg(temperature) OVER baseline AS baseline_mean
FROM (SELECT DISTINCT device_id, event_ts, temperature FROM {{usable_readings}})
WINDOW baseline AS (PARTITION BY device_id ORDER BY epoch_us(event_ts)
                    RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 5 AND abs(temperature - baseline_mean) > 1 + 4 * stddev_samp(temperature) OVER baseline
