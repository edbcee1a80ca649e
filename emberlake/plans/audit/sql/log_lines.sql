-- Each line of each file that is not blank, with the elements of its Records array.
WITH lines AS (
    SELECT file_path, delivered_ts AT TIME ZONE 'UTC' AS delivered_ts,
           unnest(string_split(content, chr(10))) AS line
    FROM audit_files
), objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS object
    FROM lines
    WHERE regexp_matches(line, '\S')
)
SELECT file_path, delivered_ts, object, json_extract(object, '$.Records[*]') AS records FROM objects
