SELECT file_id,
       max(data_type) FILTER (column_name = 'transaction_id') AS transaction_id_type,
       max(data_type) FILTER (column_name = 'customer_id') AS customer_id_type,
       max(data_type) FILTER (column_name = 'amount') AS amount_type,
       max(data_type) FILTER (column_name = 'product') AS product_type,
       max(data_type) FILTER (column_name = 'date') AS date_type,
       [transaction_id_type, customer_id_type, amount_type, product_type, date_type]
           <> ['bigint', 'string', 'double', 'string', 'date'] AS drifted
FROM discovered_types
WHERE file_id IS NOT NULL
GROUP BY file_id
