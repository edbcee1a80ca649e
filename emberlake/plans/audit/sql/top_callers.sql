WITH actions AS (
    SELECT recipient_account_id, principal_id, event_name, count(*) AS calls
    FROM {{records}}
    WHERE recipient_account_id IS NOT NULL AND principal_id IS NOT NULL
    GROUP BY recipient_account_id, principal_id, event_name
), callers AS (
    SELECT recipient_account_id, principal_id, sum(calls)::BIGINT AS call_count,
           first(event_name ORDER BY calls DESC, event_name) FILTER (event_name IS NOT NULL) AS top_event_name
    FROM actions
    GROUP BY recipient_account_id, principal_id
)
SELECT recipient_account_id,
       (row_number() OVER (account ORDER BY call_count DESC, principal_id))::INTEGER AS caller_rank,
       principal_id, call_count, call_count / sum(call_count) OVER account AS account_share, top_event_name
FROM callers
WINDOW account AS (PARTITION BY recipient_account_id)
QUALIFY caller_rank <= 5
