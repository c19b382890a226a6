SELECT object_key, upload_id, count(complete) AS rows_read, count(*) FILTER (complete) AS rows_kept
FROM current_uploads LEFT JOIN upload_rows USING (upload_id)
GROUP BY object_key, upload_id
