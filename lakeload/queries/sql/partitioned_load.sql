SELECT month, count(*) AS total_records, count(DISTINCT customer_id) AS unique_customers,
       sum(value) AS total_amount
FROM kept
GROUP BY month
