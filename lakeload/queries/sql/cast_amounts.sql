SELECT amount, count(*) AS row_count, number IS NOT NULL AS is_numeric, number AS as_double,
       value AS as_cents
FROM raw
WHERE amount IS NOT NULL
GROUP BY ALL
