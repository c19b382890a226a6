SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY sum(value) DESC, product))::INT AS rank,
       product, sum(value) AS total_amount, count(*) AS total_records
FROM kept
WHERE day IS NOT NULL AND value IS NOT NULL
GROUP BY month, product
QUALIFY rank <= 10
