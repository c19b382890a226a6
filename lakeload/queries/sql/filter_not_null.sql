SELECT * FROM stored_transactions WHERE processed_date IS NOT NULL
