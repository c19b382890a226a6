SELECT count(*) AS rows_read, count(*) FILTER (complete) AS rows_kept FROM raw
