WITH visits AS (SELECT DISTINCT day, customer_id FROM kept WHERE day IS NOT NULL),
days AS (SELECT DISTINCT day FROM visits)
SELECT days.day,
       count(DISTINCT customer_id) FILTER (visits.day = days.day) AS customers_1d,
       count(DISTINCT customer_id) FILTER (visits.day > days.day - 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_30d
FROM days JOIN visits ON visits.day BETWEEN days.day - 29 AND days.day
GROUP BY days.day
