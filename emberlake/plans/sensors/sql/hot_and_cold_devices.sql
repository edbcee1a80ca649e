WITH means AS (
    SELECT device_id, s_st_id, count(*) AS event_no, avg(temperature) AS mean_temp
    FROM sensor_readings JOIN sensors USING (device_id)
    WHERE isfinite(temperature) AND s_st_id IS NOT NULL
    GROUP BY device_id, s_st_id
), centred AS (
    SELECT *, median(mean_temp) OVER (PARTITION BY s_st_id) AS peer_median FROM means
), scaled AS (
    SELECT *, median(abs(mean_temp - peer_median)) OVER (PARTITION BY s_st_id) AS spread FROM centred
)
SELECT * EXCLUDE (spread), CASE WHEN spread < 1e-6 THEN 0 ELSE spread END AS peer_spread,
       CASE WHEN spread < 1e-6 THEN 'normal'
            WHEN mean_temp - peer_median > 5 * spread THEN 'hot'
            WHEN peer_median - mean_temp > 5 * spread THEN 'cold'
            ELSE 'normal' END AS verdict
FROM scaled
