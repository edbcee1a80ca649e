SELECT event_id, event_version, event_time, event_name,
       CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END AS copies
FROM audit_records
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_version DESC NULLS LAST, event_time DESC NULLS LAST, event_name DESC NULLS LAST) = 1
