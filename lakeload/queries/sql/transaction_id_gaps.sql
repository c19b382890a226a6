WITH ids AS (
    SELECT DISTINCT try_cast(transaction_id AS BIGINT) AS id
    FROM raw_transactions
    WHERE regexp_full_match(transaction_id, '[1-9][0-9]{0,17}')
)
SELECT lag(id) OVER (ORDER BY id) + 1 AS gap_start, id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_ids
FROM ids
QUALIFY missing_ids > 0
