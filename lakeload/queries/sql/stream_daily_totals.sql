SELECT day, count(*) FILTER (NOT late) AS total_records, count(*) FILTER (late) AS late_rows,
       sum(value) FILTER (NOT late) AS total_amount
FROM (SELECT *, landed_at::DATE - day > 7 AS late FROM kept WHERE day IS NOT NULL)
GROUP BY day
