-- The keys whose newest rows disagree.
SELECT 'customers' AS entity, customer_id AS record_id, _ingested_at, count(*) AS tied_rows,
       count(DISTINCT (name, email, segment)) AS variants, count(DISTINCT _source_file) AS files
FROM (FROM raw_customers QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY customer_id))
GROUP BY customer_id, _ingested_at HAVING variants > 1
UNION ALL
SELECT 'orders', order_id, _ingested_at, count(*),
       count(DISTINCT (customer_id, amount, status, order_date)) AS variants,
       count(DISTINCT _source_file)
FROM (FROM raw_orders QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY order_id))
GROUP BY order_id, _ingested_at HAVING variants > 1
