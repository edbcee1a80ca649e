WITH lags AS (
    SELECT record ->> 'awsRegion' AS aws_region, delivered_ts::DATE AS delivery_date,
           (epoch_us(delivered_ts) - epoch_us(event_ts)) / 1e6 AS lag_seconds
    FROM {{delivered_records}}
    WHERE event_ts IS NOT NULL
)
SELECT aws_region, delivery_date, count(*) AS record_count, count(*) FILTER (lag_seconds > 900) AS late_records,
       avg(lag_seconds) AS mean_lag_seconds, max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY aws_region, delivery_date
