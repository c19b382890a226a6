SELECT task_name,
       regexp_replace(trim(string_split_regex(coalesce(error, ''), '[\r\n]')[1], ' '), '[0-9]+', '#', 'g')
           AS cause,
       count(DISTINCT attempt_id) AS attempts, count(DISTINCT flow) AS flows,
       min(run_date) AS first_day, max(run_date) AS last_day
FROM task_attempts
WHERE state = 'failed'
GROUP BY ALL
