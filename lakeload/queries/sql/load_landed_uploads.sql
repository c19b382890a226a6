SELECT transaction_id, customer_id, amount, product, date, DATE '2025-02-01' AS processed_date
FROM upload_rows JOIN current_uploads USING (upload_id)
WHERE complete AND regexp_full_match(object_key, 'input/[^/]*')
