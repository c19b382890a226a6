WITH attempts AS (SELECT DISTINCT * FROM task_attempts),
tasks AS (
    SELECT task_no, first(state ORDER BY try_number DESC, attempt_id DESC) AS final_state,
           bool_or(state = 'failed') AS has_failed
    FROM attempts
    GROUP BY flow, run_date, run_id, task_no
),
outcomes AS (
    SELECT task_no, count(*) AS runs, count(*) FILTER (has_failed AND final_state = 'success') AS rescued,
           count(*) FILTER (final_state = 'failed') AS lost
    FROM tasks
    GROUP BY task_no
),
timings AS (
    SELECT task_no, list_sort(list(date_sub('second', started_at, ended_at))) AS seconds
    FROM attempts
    WHERE state = 'success' AND started_at IS NOT NULL AND ended_at IS NOT NULL
    GROUP BY task_no
)
SELECT outcomes.*, seconds[(len(seconds) + 1) // 2] AS median_seconds,
       seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds, seconds[-1] AS max_seconds
FROM outcomes LEFT JOIN timings USING (task_no)
