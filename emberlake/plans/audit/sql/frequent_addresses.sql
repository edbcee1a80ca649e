SELECT source_ip_address, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM audit_records
WHERE source_ip_address IS NOT NULL
GROUP BY source_ip_address
QUALIFY 500 * estimated_calls >= total_calls
