-- The summary rows that the deliveries from 25 March on insert, update or delete.
-- uses: customer_sales_summary
WITH earlier AS (
    WITH raw_customers AS (FROM main.raw_customers WHERE _ingested_at < '2025-03-25 00:00:00+00'),
         raw_orders AS (FROM main.raw_orders WHERE _ingested_at < '2025-03-25 00:00:00+00')
    FROM ({{customer_sales_summary}})
)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert'
            WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.total_amount AS old_total_amount, n.total_amount AS new_total_amount,
       o.order_count AS old_order_count, n.order_count AS new_order_count
FROM earlier o FULL JOIN customer_sales_summary n ON o.customer_id = n.customer_id
WHERE o IS DISTINCT FROM n
