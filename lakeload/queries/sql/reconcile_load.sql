SELECT transaction_id, customer_id, amount, product, date,
       CASE WHEN null_columns = '' THEN 'missing' ELSE 'dropped_null' END AS finding,
       count(*) AS copies, null_columns
FROM (
    SELECT transaction_id, customer_id, amount, product, date, null_columns FROM raw
    EXCEPT ALL
    SELECT transaction_id, customer_id, amount, product, date, null_columns FROM stored
)
GROUP BY ALL
UNION ALL
SELECT transaction_id, customer_id, amount, product, date, 'unexpected', count(*), null_columns
FROM (
    SELECT transaction_id, customer_id, amount, product, date, null_columns FROM stored
    EXCEPT ALL
    SELECT transaction_id, customer_id, amount, product, date, null_columns FROM raw
)
GROUP BY ALL
