WITH elements AS (SELECT file_path, delivered_ts, unnest(records) AS record FROM {{log_lines}})
SELECT *, record ->> 'eventID' AS event_id, record ->> 'eventTime' AS event_time,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END AS event_ts
FROM elements
