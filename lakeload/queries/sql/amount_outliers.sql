WITH positive AS (SELECT * FROM kept WHERE value > 0),
medians AS (
    SELECT product, value AS product_median
    FROM positive
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY value)
        = (count(*) OVER (PARTITION BY product) + 1) // 2
)
SELECT transaction_id, file_id, product, value AS amount_value, product_median
FROM positive JOIN medians USING (product)
WHERE value > 10 * product_median::DECIMAL(38, 2) OR 10 * value::DECIMAL(38, 2) < product_median
