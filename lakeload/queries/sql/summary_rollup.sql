SELECT CASE grouping(month, product)
           WHEN 0 THEN 'month_product' WHEN 1 THEN 'month' WHEN 2 THEN 'product' ELSE 'all'
       END AS level,
       month, product, count(*) AS total_records, count(DISTINCT customer_id) AS unique_customers,
       sum(value) AS total_amount
FROM kept
GROUP BY CUBE (month, product)
