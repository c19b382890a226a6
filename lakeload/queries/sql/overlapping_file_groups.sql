WITH RECURSIVE holders AS (
    SELECT DISTINCT file_id, transaction_id, customer_id, amount, product, date FROM kept WHERE day IS NOT NULL
),
links AS (
    SELECT DISTINCT a.file_id AS a, b.file_id AS b
    FROM holders AS a JOIN holders AS b USING (transaction_id, customer_id, amount, product, date)
),
reached(file_id, other) AS (
    SELECT DISTINCT file_id, file_id FROM raw_transactions
    UNION
    SELECT file_id, b FROM reached JOIN links ON other = a
)
SELECT file_id, min(other) AS group_id, count(*) AS group_files FROM reached GROUP BY file_id
