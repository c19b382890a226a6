SELECT column_name, normal_form, count(*) AS spellings, sum(row_count)::BIGINT AS row_count,
       first(text ORDER BY row_count DESC, text) AS main_spelling
FROM spellings
GROUP BY column_name, normal_form
HAVING count(*) > 1
