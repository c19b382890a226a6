SELECT customer_id, count(*) AS total_records, count(DISTINCT product) AS products,
       sum(value) AS total_amount, min(day) AS first_date, max(day) AS last_date
FROM stored
WHERE processed_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id
