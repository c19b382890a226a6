SELECT coalesce(sender, 'unknown') AS sender,
       count(DISTINCT file_id) AS files,
       count(source) AS rows_read,
       count(*) FILTER (complete) AS rows_kept,
       count(*) FILTER (complete AND number IS NULL) AS bad_amounts,
       (rows_read - rows_kept) / nullif(rows_read, 0) AS drop_rate
FROM raw_files FULL JOIN raw USING (file_id)
GROUP BY 1
