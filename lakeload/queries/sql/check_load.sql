SELECT 'not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM stored
UNION ALL
SELECT 'all_stamped', count(*), count(*) = 0 FROM stored WHERE processed_date IS NULL
UNION ALL
SELECT 'amounts_numeric', count(amount), count(amount) = 0 FROM stored WHERE number IS NULL
UNION ALL
SELECT 'expected_rows', count(*), count(*) = (SELECT count(*) FROM kept) FROM stored
