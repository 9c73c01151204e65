-- The rows of both feeds with their key, their place among its rows and their verdict.
-- uses: ranked_customers, ranked_orders
SELECT 'customers' AS entity, customer_id AS record_id, _source_file, _ingested_at, place,
       coalesce(email <> '', false) AS valid, 'valid_email' AS rule_name,
       (_ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date
FROM ranked_customers
UNION ALL
SELECT 'orders', order_id, _source_file, _ingested_at, place, coalesce(amount > 0, false),
       'valid_amount', (_ingested_at AT TIME ZONE 'UTC')::DATE
FROM ranked_orders
