WITH cells AS (SELECT column_name, value FROM typed_values WHERE file_id IS NOT NULL),
tops AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value <> ''
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       min(length(nullif(value, '')))::INT AS min_length,
       max(length(nullif(value, '')))::INT AS max_length,
       top_value,
       top_count
FROM unnest(['transaction_id', 'customer_id', 'amount', 'product', 'date']) AS fields(column_name)
LEFT JOIN cells USING (column_name)
LEFT JOIN tops USING (column_name)
GROUP BY ALL
