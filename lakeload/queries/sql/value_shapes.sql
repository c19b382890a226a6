SELECT column_name,
       regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT file_id) AS file_count, min(value) AS example
FROM typed_values
WHERE file_id IS NOT NULL AND column_name <> 'product' AND value <> ''
GROUP BY ALL
