-- The landed records with their caller and their time in UTC.
SELECT *, user_identity.principal_id AS principal_id,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END AS event_ts
FROM audit_records
