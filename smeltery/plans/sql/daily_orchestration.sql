-- The summary and the gate's verdict after all rows went through one CSV delivery per day.
WITH raw_customers AS (
    SELECT nullif(customer_id, '') AS customer_id, nullif(name, '') AS name,
           nullif(email, '') AS email, nullif(segment, '') AS segment,
           '' AS _source_file, (_ingested_at AT TIME ZONE 'UTC')::DATE AS _ingested_at
    FROM main.raw_customers
), raw_orders AS (
    SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, amount,
           nullif(status, '') AS status, order_date,
           '' AS _source_file, (_ingested_at AT TIME ZONE 'UTC')::DATE AS _ingested_at
    FROM main.raw_orders
)
SELECT *, (SELECT bool_and(passed) FROM ({{validation_report}})) AS gate_passed
FROM ({{customer_sales_summary}})
