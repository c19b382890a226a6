SELECT 'daily-2025-02-01' AS run_id,
       DATE '2025-02-01' AS run_date,
       CASE WHEN count(*) = 0 THEN 'failed' ELSE 'success' END AS status,
       (SELECT count(*) FROM raw_transactions) AS rows_read,
       count(*) AS total_records,
       count(DISTINCT customer_id) AS unique_customers,
       sum(number) AS total_amount,
       count(*) - count(number) AS bad_amounts
FROM kept
