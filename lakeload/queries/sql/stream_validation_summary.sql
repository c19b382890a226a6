SELECT (SELECT count(*) FROM raw_transactions) AS rows_read, count(*) AS total_records,
       count(DISTINCT customer_id) AS unique_customers, sum(number) AS total_amount,
       count(*) - count(number) AS bad_amounts
FROM kept
