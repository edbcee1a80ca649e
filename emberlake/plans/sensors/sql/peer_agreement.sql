WITH minutes AS (
    SELECT l_id, device_a AS device_id, min(temp_a) AS own, avg(temp_b) AS peers
    FROM {{neighbour_minutes}}
    GROUP BY l_id, device_a, window_start
)
SELECT l_id, device_id, count(*) AS shared_minutes, avg(own - peers) AS mean_offset,
       CASE WHEN least(max(own) - min(own), max(peers) - min(peers)) >= 1e-6
            THEN corr(own, peers) END AS correlation
FROM minutes
GROUP BY l_id, device_id
HAVING count(*) >= 10
