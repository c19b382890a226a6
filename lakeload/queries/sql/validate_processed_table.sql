SELECT count(*) AS total_records, count(DISTINCT customer_id) AS unique_customers,
       sum(number) AS total_amount, count(amount) - count(number) AS bad_amounts
FROM stored
WHERE processed_date IS NOT NULL
