WITH calendar AS (
    SELECT flow,
           unnest(generate_series(
               min(run_date), (SELECT max(run_date) FROM task_attempts), INTERVAL 1 DAY))::DATE AS run_date
    FROM task_attempts
    GROUP BY flow
),
uncovered AS (
    SELECT flow, run_date, count(attempt_id) = 0 AS without_run,
           run_date - (row_number() OVER (PARTITION BY flow ORDER BY run_date))::INT AS stretch
    FROM calendar LEFT JOIN task_attempts USING (flow, run_date)
    GROUP BY flow, run_date
    HAVING count(*) FILTER (task_no = 9 AND state = 'success') = 0
)
SELECT flow, min(run_date) AS first_day, max(run_date) AS last_day, count(*)::INT AS days,
       (count(*) FILTER (without_run))::INT AS days_without_run
FROM uncovered
GROUP BY flow, stretch
