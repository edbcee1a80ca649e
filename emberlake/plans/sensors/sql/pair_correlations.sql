SELECT l_id, device_a, device_b, count(*) AS shared_minutes, avg(temp_a) AS mean_a, avg(temp_b) AS mean_b,
       CASE WHEN least(max(temp_a) - min(temp_a), max(temp_b) - min(temp_b)) >= 1e-6
            THEN corr(temp_a, temp_b) END AS correlation
FROM {{neighbour_minutes}}
WHERE device_a < device_b
GROUP BY l_id, device_a, device_b
HAVING count(*) >= 10
