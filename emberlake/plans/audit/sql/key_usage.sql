WITH uses AS (
    SELECT user_identity.access_key_id AS access_key_id, event_ts, event_source, false AS is_new
    FROM {{records}}
    UNION ALL
    SELECT record ->> '$.userIdentity.accessKeyId', event_ts, record ->> 'eventSource', true
    FROM {{delivered_records}}
)
SELECT access_key_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS call_count,
       count(*) FILTER (is_new) AS new_calls,
       first(event_source ORDER BY event_ts DESC, event_source DESC NULLS LAST) AS last_service
FROM uses
WHERE access_key_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY access_key_id
