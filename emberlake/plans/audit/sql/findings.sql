WITH records AS (
    SELECT *, (record -> 'readOnly')::VARCHAR = 'false' AND (record ->> 'errorCode') IS NULL AS is_change
    FROM {{delivered_records}}
), judged AS (
    SELECT *, unnest([
        CASE WHEN (record ->> '$.userIdentity.type') = 'Root' THEN 'root_use' END,
        CASE WHEN is_change AND (record ->> 'eventSource') = 'journal.cloud.example' THEN 'logging_change' END,
        CASE WHEN is_change AND (record ->> 'eventSource') = 'identity.cloud.example' THEN 'policy_change' END
    ]) AS rule_name
    FROM records
)
SELECT DISTINCT rule_name, event_id, event_time, record ->> 'eventName' AS event_name,
       record ->> 'recipientAccountId' AS recipient_account_id,
       record ->> '$.userIdentity.principalId' AS principal_id, record ->> 'sourceIPAddress' AS source_ip_address
FROM judged
WHERE rule_name IS NOT NULL
