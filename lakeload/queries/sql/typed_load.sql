SELECT try_cast(transaction_id AS BIGINT) AS transaction_id, customer_id, value AS amount, product,
       day AS date, DATE '2025-02-01' AS processed_date
FROM kept
WHERE regexp_full_match(kept.transaction_id, '-?(0|[1-9][0-9]*)')
  AND try_cast(kept.transaction_id AS BIGINT) IS NOT NULL
  AND value IS NOT NULL
  AND day IS NOT NULL
