SELECT count(*) AS total_records, count(DISTINCT customer_id) AS unique_customers,
       CASE WHEN count(number) > 0
            THEN coalesce(sum(value)::DOUBLE, 0) + coalesce(sum(number) FILTER (value IS NULL), 0)
       END AS total_amount,
       count(amount) - count(number) AS bad_amounts
FROM stored
WHERE processed_date IS NOT NULL
