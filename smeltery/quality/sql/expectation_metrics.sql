-- How many latest rows pass and fail each rule.
-- uses: ranked_customers, ranked_orders
SELECT 'valid_email' AS rule_name, 'customers' AS entity, 'drop' AS action,
       count(*) FILTER (email <> '') AS passed_rows, count(*) - passed_rows AS failed_rows
FROM ranked_customers WHERE place = 1
UNION ALL
SELECT 'valid_amount', 'orders', 'drop', count(*) FILTER (amount > 0) AS passed, count(*) - passed
FROM ranked_orders WHERE place = 1
UNION ALL
SELECT 'valid_status', 'orders', 'warn',
       count(*) FILTER (status IN ('completed', 'pending', 'cancelled')) AS passed,
       count(*) - passed
FROM ranked_orders WHERE place = 1
