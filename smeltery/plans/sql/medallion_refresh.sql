-- The summary after two incremental loads.
-- uses: incrementally_loaded
WITH raw_customers AS (
    SELECT customer_id, name, email, segment, _source_file, load_run AS _ingested_at
    FROM incrementally_loaded WHERE entity = 'customers'
), raw_orders AS (
    SELECT order_id, customer_id, amount, status, order_date, _source_file, load_run AS _ingested_at
    FROM incrementally_loaded WHERE entity = 'orders'
)
FROM ({{customer_sales_summary}})
