WITH incoming AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY landed_at DESC, file_id DESC, customer_id DESC, amount DESC, product DESC, date DESC
    ) = 1
),
existing AS (
    SELECT * FROM stored
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY processed_date DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
                 product DESC NULLS LAST, date DESC NULLS LAST
    ) = 1
),
actions AS (
    SELECT transaction_id,
           CASE WHEN e.source IS NULL THEN 'inserted'
                WHEN i.source IS NULL THEN 'kept'
                WHEN i.customer_id = e.customer_id AND i.amount = e.amount
                     AND i.product = e.product AND i.date = e.date THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM incoming AS i FULL JOIN existing AS e USING (transaction_id)
)
SELECT transaction_id, customer_id, amount, product, date, DATE '2025-02-01' AS processed_date, action
FROM incoming JOIN actions USING (transaction_id)
WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT transaction_id, customer_id, amount, product, date, processed_date, action
FROM existing JOIN actions USING (transaction_id)
WHERE action IN ('unchanged', 'kept')
