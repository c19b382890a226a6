WITH replacements AS (
    SELECT upload_id, put_at,
           lead(put_at) OVER (PARTITION BY object_key ORDER BY put_at, upload_id) AS replaced_at
    FROM csv_uploads
    WHERE regexp_full_match(object_key, 'input/[^/]*')
), held AS (
    SELECT * FROM upload_rows JOIN replacements USING (upload_id) WHERE complete
)
SELECT transaction_id, customer_id, amount, product, date, min(upload_id) AS upload_id,
       bool_or(replaced_at::DATE > put_at::DATE) AS ever_loaded
FROM held
WHERE transaction_id NOT IN (SELECT transaction_id FROM held WHERE replaced_at IS NULL)
GROUP BY ALL
