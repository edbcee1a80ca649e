WITH touches AS (
    SELECT *, unnest(list_distinct(list_transform(resources, lambda resource: resource.arn))) AS arn
    FROM {{records}}
    WHERE NOT read_only AND error_code IS NULL AND event_ts IS NOT NULL
)
SELECT arn, count(*) OVER (PARTITION BY arn) AS change_count, event_ts AS last_ts, event_id, event_name,
       principal_id
FROM touches
QUALIFY row_number() OVER (
    PARTITION BY arn
    ORDER BY event_ts DESC, event_id DESC NULLS LAST, event_name DESC NULLS LAST, principal_id DESC NULLS LAST) = 1
