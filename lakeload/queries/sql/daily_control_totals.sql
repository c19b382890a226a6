SELECT CASE WHEN day IS NULL THEN 'unknown' ELSE date END AS day,
       count(*) FILTER (source = 'raw') AS raw_rows,
       count(*) FILTER (source = 'stored') AS stored_rows,
       coalesce(sum(value) FILTER (source = 'raw'), 0) AS raw_amount,
       coalesce(sum(value) FILTER (source = 'stored'), 0) AS stored_amount,
       raw_rows = stored_rows AND raw_amount = stored_amount AS matches
FROM transactions
WHERE complete OR source = 'stored'
GROUP BY 1
