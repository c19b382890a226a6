SELECT transaction_id, customer_id, amount, product, date, file_id, landed_at FROM kept
