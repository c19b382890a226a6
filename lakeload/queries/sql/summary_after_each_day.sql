WITH landed AS (SELECT landed_at::DATE AS landing_day, customer_id, value FROM kept),
days AS (SELECT DISTINCT landing_day FROM landed),
figures AS (
    SELECT days.landing_day, count(*) AS total_records,
           count(DISTINCT customer_id) AS unique_customers, sum(value) AS total_amount
    FROM days JOIN landed ON landed.landing_day <= days.landing_day
    GROUP BY days.landing_day
)
SELECT landing_day, total_records, unique_customers,
       unique_customers - lag(unique_customers, 1, 0) OVER (ORDER BY landing_day) AS new_customers,
       total_amount
FROM figures
