-- The rows of each file, and its missing emails or negative amounts.
SELECT 'customers' AS entity, _source_file, count(*) AS row_count,
       count(*) FILTER (email IS NULL OR email = '') AS defect_count
FROM raw_customers GROUP BY _source_file
UNION ALL
SELECT 'orders', _source_file, count(*), count(*) FILTER (amount < 0)
FROM raw_orders GROUP BY _source_file
