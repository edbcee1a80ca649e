SELECT origin_key, recipient_account_id, count(DISTINCT access_key_id) AS key_count, max(hops) AS max_hops,
       count(*) AS call_count, count(error_code) AS error_count, count(*) FILTER (NOT read_only) AS write_count
FROM audit_records JOIN {{role_chain_origins}} ON access_key_id = user_identity.access_key_id
WHERE origin_key IS NOT NULL
GROUP BY origin_key, recipient_account_id
