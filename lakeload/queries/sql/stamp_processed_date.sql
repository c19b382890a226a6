SELECT * REPLACE (DATE '2025-02-01' AS processed_date) FROM extended_transactions
