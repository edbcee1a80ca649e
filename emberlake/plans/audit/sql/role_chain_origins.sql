WITH RECURSIVE grants AS (
    SELECT user_identity.access_key_id AS parent, response_elements['credentials'] AS credentials
    FROM audit_records
    WHERE event_name = 'AssumeRole' AND error_code IS NULL AND user_identity.access_key_id IS NOT NULL
), children AS (
    SELECT try(json_extract_string(credentials, '$.accessKeyId')) AS access_key_id, min(parent) AS parent_key
    FROM grants
    WHERE try(json_type(credentials, '$.accessKeyId')) = 'VARCHAR'
    GROUP BY access_key_id
), descent AS (
    SELECT access_key_id, parent_key AS origin_key, 1 AS hops
    FROM children
    WHERE parent_key NOT IN (SELECT access_key_id FROM children)
    UNION ALL
    SELECT c.access_key_id, d.origin_key, d.hops + 1
    FROM descent d JOIN children c ON c.parent_key = d.access_key_id
), usage AS (
    SELECT user_identity.access_key_id AS access_key_id, count(*) AS calls FROM audit_records GROUP BY 1
)
SELECT access_key_id, parent_key, origin_key, hops, coalesce(calls, 0) AS call_count
FROM children LEFT JOIN descent USING (access_key_id) LEFT JOIN usage USING (access_key_id)
