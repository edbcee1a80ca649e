SELECT event_ts::DATE AS event_date, recipient_account_id, aws_region, event_source, count(*) AS call_count,
       count(error_code) AS error_count, count(*) FILTER (NOT read_only) AS write_count,
       error_count / call_count AS error_share, count(DISTINCT principal_id) AS caller_count
FROM {{records}}
GROUP BY event_date, recipient_account_id, aws_region, event_source
