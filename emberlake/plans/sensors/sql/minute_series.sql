WITH minutes AS {{minute_means}}, gaps AS (
    SELECT *, date_diff('minute', window_start, lead(window_start) OVER in_order) AS span,
           lead(mean_temp) OVER in_order AS next_mean
    FROM minutes
    WINDOW in_order AS (PARTITION BY device_id ORDER BY window_start)
)
SELECT *, false AS filled FROM minutes
UNION ALL
SELECT device_id, window_start + to_minutes(step), 0, mean_temp + (next_mean - mean_temp) * step / span, true
FROM gaps JOIN range(1, 6) steps(step) ON step < span
WHERE span <= 6
