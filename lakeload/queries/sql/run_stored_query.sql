SELECT processed_date, count(*) AS total_records, count(DISTINCT customer_id) AS unique_customers,
       sum(value) AS total_amount
FROM stored
WHERE processed_date IS NOT NULL
GROUP BY processed_date
