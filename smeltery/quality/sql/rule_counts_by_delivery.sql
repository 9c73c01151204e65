-- How many of the latest rows that each file gave pass and fail each rule.
-- uses: delivered_rows
SELECT entity, _source_file, rule_name, action, count(*) FILTER (valid) AS passed_rows,
       count(*) - passed_rows AS failed_rows
FROM (
    SELECT entity, _source_file, rule_name, 'drop' AS action, valid, place FROM delivered_rows
    UNION ALL
    SELECT 'orders', _source_file, 'valid_status', 'warn',
           status IN ('completed', 'pending', 'cancelled'), place
    FROM ranked_orders
)
WHERE place = 1
GROUP BY entity, _source_file, rule_name, action
