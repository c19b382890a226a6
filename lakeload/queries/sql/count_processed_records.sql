SELECT count(*) AS total_records FROM stored_transactions
