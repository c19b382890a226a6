-- The tables that the other files of this folder build on.
WITH all_transactions AS (
    SELECT 'raw' AS source, * FROM raw_transactions
    UNION ALL BY NAME
    SELECT 'stored' AS source, * FROM stored_transactions
),
converted AS (
    SELECT *,
           concat_ws(',',
               CASE WHEN coalesce(transaction_id, '') = '' THEN 'transaction_id' END,
               CASE WHEN coalesce(customer_id, '') = '' THEN 'customer_id' END,
               CASE WHEN coalesce(amount, '') = '' THEN 'amount' END,
               CASE WHEN coalesce(product, '') = '' THEN 'product' END,
               CASE WHEN coalesce(date, '') = '' THEN 'date' END) AS null_columns,
           CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(amount AS DOUBLE))
                THEN try_cast(amount AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS day
    FROM all_transactions
),
transactions AS (
    SELECT *,
           null_columns = '' AS complete,
           CASE WHEN abs(number) < 1e15 THEN try_cast(amount AS DECIMAL(18, 2)) END AS value,
           CASE WHEN day IS NULL THEN 'unknown' ELSE left(date, 7) END AS month
    FROM converted
),
raw AS (SELECT * FROM transactions WHERE source = 'raw'),
kept AS (SELECT * FROM raw WHERE complete),
stored AS (SELECT * FROM transactions WHERE source = 'stored'),

current_uploads AS (
    SELECT *, count(*) OVER (PARTITION BY object_key) - 1 AS replaced
    FROM csv_uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY put_at DESC, upload_id DESC) = 1
),
upload_lines AS (
    SELECT upload_id, line_no, line,
           line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"|[^,]*)', 1),
               lambda field: nullif(
                   CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
           ) AS fields
    FROM (
        SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT upload_id, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM csv_uploads
        )
    )
    WHERE NOT regexp_full_match(line, ' *')
),
upload_rows AS (
    SELECT upload_id, fields[1] AS transaction_id, fields[2] AS customer_id, fields[3] AS amount,
           fields[4] AS product, fields[5] AS date, list_count(fields[1:5]) = 5 AS complete
    FROM upload_lines
    WHERE NOT is_header
),

-- The values whose type is discovered: by column of the extended feed, and by raw file and field.
typed_values AS (
    SELECT NULL AS file_id, column_name, value
    FROM extended_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT file_id, column_name, value
    FROM raw_transactions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (transaction_id, customer_id, amount, product, date))
),
discovered_types AS (
    SELECT file_id, column_name, count(text) AS filled,
           CASE WHEN bool_and(regexp_full_match(text, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]'))
                THEN 'boolean'
                WHEN bool_and(regexp_full_match(text, '-?(0|[1-9][0-9]*)'))
                THEN CASE WHEN count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint' ELSE 'string' END
                WHEN bool_and(regexp_full_match(text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?'))
                THEN 'double'
                WHEN bool_and(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND real_day)
                THEN 'date'
                WHEN bool_and(real_day AND regexp_full_match(text,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?'))
                THEN 'timestamp'
                ELSE 'string' END AS data_type
    FROM (
        SELECT *, nullif(value, '') AS text,
               CASE WHEN value <> '' THEN value >= '0001' AND try_cast(left(value, 10) AS DATE) IS NOT NULL
               END AS real_day
        FROM typed_values
    )
    GROUP BY ALL
),

spellings AS (
    SELECT column_name, text, count(*) AS row_count,
           trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS normal_form
    FROM (SELECT customer_id, product FROM kept) UNPIVOT (text FOR column_name IN (customer_id, product))
    GROUP BY column_name, text
)
