SELECT upload_id, data.line_no,
       CASE WHEN data.line = header.line THEN 'repeated_header'
            WHEN len(data.fields) < len(header.fields) THEN 'too_few'
            ELSE 'too_many' END AS problem,
       len(data.fields)::INT AS field_count, data.line
FROM upload_lines AS data JOIN upload_lines AS header USING (upload_id)
WHERE header.is_header
  AND NOT data.is_header
  AND (data.line = header.line OR len(data.fields) <> len(header.fields))
