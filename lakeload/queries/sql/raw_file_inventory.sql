SELECT file_id, object_key, size_bytes, last_modified, coalesce(row_count, 0) AS row_count,
       CASE WHEN object_key IS NULL THEN 'unlisted'
            WHEN row_count IS NULL THEN 'empty'
            ELSE 'ok' END AS status
FROM raw_files
FULL JOIN (SELECT file_id, count(*) AS row_count FROM raw_transactions GROUP BY 1) USING (file_id)
