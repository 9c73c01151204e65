-- What erasing the dormant customers takes from each of the five tables, and what it leaves.
-- uses: customer_sales_summary
WITH dormant AS (
    SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM raw_customers WHERE _ingested_at >= '2025-01-31 00:00:00+00'
    EXCEPT SELECT customer_id FROM raw_orders WHERE _ingested_at >= '2025-01-31 00:00:00+00'
), stored (table_name, customer_id, last_owner, amount) AS (
    SELECT 'bronze_orders', customer_id,
           first_value(customer_id) OVER (PARTITION BY order_id ORDER BY place), NULL::DECIMAL(20,2)
    FROM ranked_orders
    UNION ALL SELECT 'bronze_customers', customer_id, NULL, NULL FROM raw_customers
    UNION ALL SELECT 'silver_customers', customer_id, NULL, NULL FROM silver_customers
    UNION ALL SELECT 'silver_orders', customer_id, NULL, amount FROM silver_orders
    UNION ALL SELECT 'customer_sales_summary', customer_id, NULL, total_amount
    FROM customer_sales_summary
), marked AS (
    SELECT *, coalesce(customer_id IN (FROM dormant) OR last_owner IN (FROM dormant), false) AS gone
    FROM stored
)
SELECT table_name, count(*) FILTER (gone) AS deleted_rows,
       count(*) FILTER (NOT gone) AS remaining_rows,
       count(DISTINCT customer_id) FILTER (NOT gone) AS remaining_customers,
       coalesce(sum(amount) FILTER (NOT gone), if_empty)::DECIMAL(30,2) AS remaining_amount
FROM (VALUES ('bronze_customers', NULL), ('bronze_orders', NULL), ('silver_customers', NULL),
             ('silver_orders', 0), ('customer_sales_summary', 0)) AS listed (table_name, if_empty)
LEFT JOIN marked USING (table_name)
GROUP BY table_name, if_empty
