SELECT null_columns, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       sum(value) AS lost_amount
FROM raw
WHERE NOT complete
GROUP BY null_columns
