WITH headers AS (
    SELECT upload_id, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names
    FROM upload_lines
    WHERE is_header
)
SELECT upload_id,
       fields[list_position(names, 'transaction_id')] AS transaction_id,
       fields[list_position(names, 'customer_id')] AS customer_id,
       fields[list_position(names, 'amount')] AS amount,
       fields[list_position(names, 'product')] AS product,
       fields[list_position(names, 'date')] AS date
FROM upload_lines JOIN headers USING (upload_id)
WHERE NOT is_header
  AND list_has_any(names, ['transaction_id', 'customer_id', 'amount', 'product', 'date'])
