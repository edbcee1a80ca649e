WITH leads AS (
    SELECT device_id, (epoch_us(event_ts) - epoch_us(arrival_ts)) / 1e6 AS lead_seconds
    FROM {{readings}}
    WHERE device_id IS NOT NULL
)
SELECT device_id, count(*) AS event_no, count(*) FILTER (lead_seconds > 60) AS ahead_no,
       count(*) FILTER (lead_seconds < -604800) AS reset_no, count(*) - count(lead_seconds) AS undated_no,
       max(lead_seconds) FILTER (lead_seconds > 60) AS greatest_lead_seconds
FROM leads
GROUP BY device_id
HAVING ahead_no + reset_no + undated_no > 0
