SELECT CASE grouping(city, manufacturer)
            WHEN 0 THEN 'both' WHEN 1 THEN 'city' WHEN 2 THEN 'manufacturer' ELSE 'total' END AS grouped_by,
       city, manufacturer, count(DISTINCT device_id) AS device_count, count(*) AS event_no,
       count(*) FILTER (in_alert) AS alert_no, alert_no / event_no AS alert_share, avg(temperature) AS mean_temp
FROM {{typed_readings}} JOIN locations USING (l_id)
WHERE isfinite(temperature)
GROUP BY CUBE (city, manufacturer)
HAVING count(*) > 0
