WITH calendar AS (
    SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM raw_transactions
),
counts AS (SELECT day, count(source) AS row_count FROM calendar LEFT JOIN kept USING (day) GROUP BY day),
baselines AS (
    SELECT today.day, today.row_count,
           CASE WHEN count(earlier.day) = 4 THEN median(earlier.row_count) END AS baseline
    FROM counts AS today LEFT JOIN counts AS earlier ON today.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY today.day, today.row_count
)
SELECT *,
       CASE WHEN baseline IS NULL THEN 'unknown'
            WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'ok' END AS alert
FROM baselines
