SELECT transaction_id, customer_id, amount, product, date, file_id, landed_at,
       count(*) OVER (PARTITION BY transaction_id) AS rows_seen
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY landed_at DESC, file_id DESC, customer_id DESC, amount DESC, product DESC, date DESC
) = 1
