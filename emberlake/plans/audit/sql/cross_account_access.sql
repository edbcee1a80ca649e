WITH touches AS (
    SELECT *, user_identity.account_id AS caller_account, coalesce(shared_event_id, event_id) AS action_id,
           unnest(resources) AS resource
    FROM {{records}}
)
SELECT caller_account, resource.account_id AS owner_account, count(DISTINCT action_id) AS action_count,
       count(DISTINCT action_id) FILTER (error_code IS NOT NULL) AS failed_actions,
       count(DISTINCT resource.arn) AS resource_count, count(DISTINCT principal_id) AS caller_count
FROM touches
WHERE action_id IS NOT NULL AND caller_account <> resource.account_id
GROUP BY caller_account, owner_account
