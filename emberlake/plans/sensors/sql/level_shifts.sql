WITH points AS (
    SELECT device_a AS device_id, window_start, avg(temp_a - temp_b) AS difference
    FROM {{neighbour_minutes}}
    GROUP BY device_a, window_start
), candidates AS (
    SELECT DISTINCT device_id, date_trunc('hour', window_start) AS step_ts FROM points
), steps AS (
    SELECT device_id, step_ts,
           avg(difference) FILTER (window_start < step_ts) AS offset_before,
           avg(difference) FILTER (window_start >= step_ts) AS offset_after,
           regr_r2(difference, (window_start >= step_ts)::INTEGER) AS explained_share
    FROM candidates JOIN points USING (device_id)
    GROUP BY device_id, step_ts
    HAVING min(window_start) < step_ts
)
SELECT * FROM steps
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY explained_share DESC, step_ts DESC) = 1
    AND abs(offset_after - offset_before) >= 5 AND explained_share >= 0.5
