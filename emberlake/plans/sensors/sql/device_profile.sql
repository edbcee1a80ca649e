SELECT device_id, min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM {{decoded_messages}}
GROUP BY device_id
ORDER BY device_id NULLS FIRST
