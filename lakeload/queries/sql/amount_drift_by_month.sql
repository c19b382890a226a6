WITH dated AS (
    SELECT date_trunc('month', day) AS first_day, value
    FROM kept
    WHERE day IS NOT NULL AND value IS NOT NULL
),
paired AS (
    SELECT first_day, value, 1 AS is_current FROM dated
    UNION ALL
    SELECT first_day + INTERVAL 1 MONTH, value, 0 FROM dated
),
counted AS (
    SELECT first_day,
           sum(is_current) OVER whole AS row_count,
           sum(1 - is_current) OVER whole AS previous_rows,
           sum(is_current) OVER up_to AS current_so_far,
           sum(1 - is_current) OVER up_to AS previous_so_far
    FROM paired
    WINDOW whole AS (PARTITION BY first_day), up_to AS (PARTITION BY first_day ORDER BY value)
)
SELECT strftime(first_day, '%Y-%m') AS month, row_count::BIGINT AS row_count,
       previous_rows::BIGINT AS previous_rows,
       max(abs(current_so_far / row_count - previous_so_far / previous_rows)) AS distance
FROM counted
WHERE row_count > 0 AND previous_rows > 0
GROUP BY ALL
