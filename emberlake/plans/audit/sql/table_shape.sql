SELECT unnest(['name', 'path']) AS read_by, (SELECT count(*) FROM audit_records) AS row_count,
       (SELECT count(*) FROM (DESCRIBE audit_records))::INTEGER AS column_count
