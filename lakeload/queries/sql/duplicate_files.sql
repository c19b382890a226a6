WITH files AS (
    SELECT file_id, min(landed_at) AS landed_at, count(*) AS row_count,
           list_sort(list([transaction_id, customer_id, amount, product, date])) AS content
    FROM raw_transactions
    GROUP BY file_id
)
SELECT file_id,
       first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id,
       row_count
FROM files
QUALIFY file_id <> original_file_id
