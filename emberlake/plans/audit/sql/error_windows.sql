WITH records AS {{delivered_records}}
SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       record ->> 'recipientAccountId' AS recipient_account_id, record ->> 'eventSource' AS event_source,
       count(*) AS call_count, count(record ->> 'errorCode') AS error_count,
       error_count / call_count AS error_share
FROM records
WHERE date_trunc('hour', event_ts) + INTERVAL 75 MINUTE <= (SELECT max(event_ts) FROM records)
GROUP BY window_start, recipient_account_id, event_source
