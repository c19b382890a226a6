WITH headers AS (
    SELECT upload_id, separator,
           list_transform(string_split(line, mark), lambda name: lower(trim(name, ' "'))) AS names,
           ['transaction_id', 'customer_id', 'amount', 'product', 'date'] AS expected
    FROM upload_lines,
         (VALUES (1, 'comma', ','), (2, 'semicolon', ';'), (3, 'pipe', '|'), (4, 'tab', chr(9)))
             AS separators(preference, separator, mark)
    WHERE is_header
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY len(names) DESC, preference) = 1
)
SELECT upload_id, separator, len(names)::INT AS column_count,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN NOT list_has_any(names, expected) THEN 'no_header'
            WHEN list_contains(names, '') OR list_unique(names) < len(names) THEN 'ambiguous'
            WHEN NOT list_has_all(names, expected) THEN 'missing_columns'
            WHEN len(names) > 5 THEN 'extra_columns'
            WHEN names <> expected THEN 'reordered'
            ELSE 'ok' END AS verdict
FROM csv_uploads LEFT JOIN headers USING (upload_id)
