WITH attempts AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY flow, run_date, run_id, task_no ORDER BY try_number DESC, attempt_id DESC
           ) = 1 AS is_final
    FROM (SELECT DISTINCT * FROM task_attempts)
),
runs AS (
    SELECT flow, run_date, run_id,
           coalesce(list(task_no) FILTER (is_final AND state = 'success'), []) AS done,
           bool_or(is_final AND task_no BETWEEN 1 AND 9 AND state IN ('failed', 'upstream_failed')) AS broke,
           count(*) AS attempts,
           count(*) FILTER (state = 'failed') AS failed_attempts
    FROM attempts
    GROUP BY ALL
)
SELECT flow, run_date, run_id,
       CASE WHEN list_has_all(done, range(1, 10)) THEN 'success'
            WHEN broke THEN 'failed'
            ELSE 'incomplete' END AS status,
       list_filter(range(1, 10), lambda task: NOT list_contains(done, task))[1]::INT AS resume_task_no,
       list_contains(done, 10) AS notified, attempts, failed_attempts
FROM runs
