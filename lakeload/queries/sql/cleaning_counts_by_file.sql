SELECT file_id, count(*) AS rows_read, count(*) FILTER (complete) AS rows_kept,
       count(*) - count(nullif(transaction_id, '')) AS no_transaction_id,
       count(*) - count(nullif(customer_id, '')) AS no_customer_id,
       count(*) - count(nullif(amount, '')) AS no_amount,
       count(*) - count(nullif(product, '')) AS no_product,
       count(*) - count(nullif(date, '')) AS no_date
FROM raw
GROUP BY file_id
