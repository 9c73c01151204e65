-- The five tables' sizes, the revenue and the gate's verdict after one CSV delivery per day.
-- It reads `delivered_customers` and `delivered_orders`.
WITH raw_customers AS (
    SELECT nullif(customer_id, '') AS customer_id, nullif(name, '') AS name,
           nullif(email, '') AS email, nullif(segment, '') AS segment,
           '' AS _source_file, (_ingested_at AT TIME ZONE 'UTC')::DATE AS _ingested_at
    FROM delivered_customers
), raw_orders AS (
    SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, amount,
           nullif(status, '') AS status, order_date,
           '' AS _source_file, (_ingested_at AT TIME ZONE 'UTC')::DATE AS _ingested_at
    FROM delivered_orders
)
SELECT (SELECT count(*) FROM raw_customers) AS bronze_customer_rows,
       (SELECT count(*) FROM raw_orders) AS bronze_order_rows,
       (SELECT count(*) FROM ({{silver_customers}})) AS silver_customer_rows,
       (SELECT count(*) FROM ({{silver_orders}})) AS silver_order_rows,
       count(*) AS summary_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(30,2) AS total_amount,
       (SELECT bool_and(passed) FROM ({{validation_report}})) AS gate_passed
FROM ({{customer_sales_summary}})
