-- The keys whose rows differ under the rules on trial. Rules never alter a silver row.
-- uses: customer_sales_summary
WITH dev_customers AS (
    FROM ranked_customers WHERE place = 1 AND contains(email, '@')
), dev_orders AS (
    FROM ranked_orders
    WHERE place = 1 AND amount <> 0 AND status IN ('completed', 'pending', 'cancelled')
), dev_summary AS (
    WITH sales AS (
        FROM dev_orders JOIN dev_customers USING (customer_id) WHERE status = 'completed'
    )
    FROM ({{summary_of_sales}})
), silver_keys (table_name, record_id, side) AS (
    SELECT 'silver_customers', customer_id, 'only_prod' FROM silver_customers
    UNION ALL SELECT 'silver_customers', customer_id, 'only_dev' FROM dev_customers
    UNION ALL SELECT 'silver_orders', order_id, 'only_prod' FROM silver_orders
    UNION ALL SELECT 'silver_orders', order_id, 'only_dev' FROM dev_orders
)
SELECT table_name, record_id, min(side) AS difference, NULL::VARCHAR AS changed_columns
FROM silver_keys GROUP BY ALL HAVING count(*) = 1
UNION ALL
SELECT 'customer_sales_summary', coalesce(p.customer_id, d.customer_id),
       CASE WHEN d.customer_id IS NULL THEN 'only_prod' WHEN p.customer_id IS NULL THEN 'only_dev'
            ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           if(p.total_amount <> d.total_amount, 'total_amount', NULL),
           if(p.order_count <> d.order_count, 'order_count', NULL),
           if(p.avg_order_amount <> d.avg_order_amount, 'avg_order_amount', NULL),
           if(p.last_order_date IS DISTINCT FROM d.last_order_date, 'last_order_date', NULL)) END
FROM customer_sales_summary AS p FULL JOIN dev_summary AS d ON p.customer_id = d.customer_id
WHERE p IS DISTINCT FROM d
