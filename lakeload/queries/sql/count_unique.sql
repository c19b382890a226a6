SELECT count(DISTINCT customer_id) AS unique_customers FROM stored_transactions
