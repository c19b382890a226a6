SELECT time_bucket(INTERVAL 6 HOUR, landed_at) - to_hours(hours) AS window_start,
       count(*) AS rows_read, count(*) FILTER (NOT complete) AS rows_dropped,
       rows_dropped * 10 > rows_read AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours FROM raw)
GROUP BY 1
