WITH line_counts AS (
    SELECT file_path, count(*) AS lines, count(*) - count(object) AS broken,
           count(*) FILTER (len(records) = 0) AS recordless
    FROM {{log_lines}}
    GROUP BY file_path
), record_counts AS (
    SELECT file_path, count(*) AS records, count(*) - count(event_ts) AS bad_times
    FROM {{delivered_records}}
    GROUP BY file_path
)
SELECT file_path, coalesce(lines, 0) AS line_count, coalesce(broken, 0) AS broken_lines,
       coalesce(recordless, 0) AS recordless_lines, coalesce(records, 0) AS record_count,
       coalesce(bad_times, 0) AS bad_time_records,
       CASE WHEN records > 0 THEN nullif(
           first(file_path) OVER (PARTITION BY content ORDER BY delivered_ts, file_path), file_path) END AS copy_of
FROM audit_files LEFT JOIN line_counts USING (file_path) LEFT JOIN record_counts USING (file_path)
