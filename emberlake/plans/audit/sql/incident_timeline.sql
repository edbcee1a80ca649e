WITH calls AS (
    SELECT *, coalesce(regexp_full_match(source_ip_address,
                  '(203\.0\.113|198\.51\.100)\.(\d|[1-9]\d|1\d\d|2[0-4]\d|25[0-5])'), false) AS from_suspect
    FROM {{records}}
    WHERE principal_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT principal_id, event_ts,
       date_diff('second', min(event_ts) FILTER (from_suspect) OVER (PARTITION BY principal_id), event_ts)
           AS seconds_after,
       from_suspect, event_id, event_name, source_ip_address, error_code
FROM calls
QUALIFY seconds_after BETWEEN 0 AND 86399
