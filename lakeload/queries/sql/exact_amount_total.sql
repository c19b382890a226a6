SELECT count(value) AS valued_rows, count(*) - count(value) AS unvalued_rows,
       sum(value) FILTER (value > 0) AS sales_total, sum(value) FILTER (value < 0) AS refund_total,
       sum(value) AS total_amount
FROM kept
