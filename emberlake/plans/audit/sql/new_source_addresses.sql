WITH pairs AS (
    SELECT principal_id, source_ip_address, min(event_ts) AS first_ts, count(*) AS call_count
    FROM {{records}}
    WHERE principal_id IS NOT NULL AND source_ip_address IS NOT NULL AND user_identity.invoked_by IS NULL
      AND event_ts IS NOT NULL
    GROUP BY principal_id, source_ip_address
)
SELECT *, rank() OVER (PARTITION BY principal_id ORDER BY first_ts) - 1 AS known_addresses,
       first_ts = min(first_ts) OVER (PARTITION BY source_ip_address) AS new_to_all
FROM pairs
QUALIFY first_ts >= min(first_ts) OVER (PARTITION BY principal_id) + INTERVAL 168 HOUR
