SELECT position::INT AS position, column_name, coalesce(data_type, 'string') AS data_type,
       coalesce(filled, 0) AS filled
FROM unnest([
    'transaction_id', 'customer_id', 'amount', 'product', 'date', 'quantity', 'tax_rate', 'is_gift',
    'paid_at', 'store_code', 'receipt_no', 'ship_date', 'note', 'processed_date'
]) WITH ORDINALITY AS header(column_name, position)
LEFT JOIN (SELECT * FROM discovered_types WHERE file_id IS NULL) USING (column_name)
