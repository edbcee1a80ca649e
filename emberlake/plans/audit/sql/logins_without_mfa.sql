WITH logins AS (
    SELECT user_identity.arn AS arn, user_identity.type AS identity_type, event_ts,
           response_elements['ConsoleLogin'] IS NOT DISTINCT FROM 'Success' AS succeeded,
           succeeded AND try(json_extract_string(additional_event_data, '$.MFAUsed'))
                         IS DISTINCT FROM 'Yes' AS is_weak
    FROM {{records}}
    WHERE event_name = 'ConsoleLogin' AND user_identity.arn IS NOT NULL
)
SELECT arn, count(*) AS login_count, count(*) FILTER (NOT succeeded) AS failed_count,
       count(*) FILTER (is_weak) AS no_mfa_count, count(*) FILTER (identity_type = 'Root') > 0 AS is_root,
       max(event_ts) FILTER (is_weak) AS last_no_mfa_ts
FROM logins
GROUP BY arn
HAVING no_mfa_count > 0
