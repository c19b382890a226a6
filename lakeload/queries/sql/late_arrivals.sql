WITH lags AS (
    SELECT month, (landed_at::DATE - day)::INT AS days_late,
           row_number() OVER (PARTITION BY month ORDER BY days_late) AS place,
           count(*) OVER (PARTITION BY month) AS n
    FROM kept
    WHERE day IS NOT NULL
)
SELECT month, count(*) AS row_count,
       count(*) FILTER (days_late < 0) AS future_rows,
       count(*) FILTER (days_late > 1) AS late_rows,
       max(days_late) FILTER (place = (n + 1) // 2) AS median_lag,
       max(days_late) FILTER (place = (95 * n + 99) // 100) AS p95_lag,
       max(days_late) AS max_lag
FROM lags
GROUP BY month
