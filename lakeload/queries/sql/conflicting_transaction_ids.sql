SELECT transaction_id, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       count(DISTINCT (customer_id, amount, product, date)) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT customer_id) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT amount) > 1 THEN 'amount' END,
           CASE WHEN count(DISTINCT product) > 1 THEN 'product' END,
           CASE WHEN count(DISTINCT date) > 1 THEN 'date' END) AS differing_fields
FROM kept
GROUP BY transaction_id
HAVING count(*) > 1
