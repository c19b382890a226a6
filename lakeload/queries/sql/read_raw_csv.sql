SELECT upload_id, transaction_id, customer_id, amount, product, date FROM upload_rows
