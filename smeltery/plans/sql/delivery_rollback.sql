-- The clean orders that differ once the order file of 12 February is withdrawn.
-- uses: silver_orders
WITH repaired AS (
    WITH raw_orders AS (FROM main.raw_orders WHERE _source_file <> 'orders_20250212.csv')
    FROM ({{silver_orders}})
)
SELECT coalesce(b.order_id, a.order_id) AS order_id,
       CASE WHEN a.amount IS NULL THEN 'removed'
            WHEN b.amount IS NULL THEN 'restored' ELSE 'reverted' END AS action,
       b.amount AS amount_before, a.amount AS amount_after, a._source_file AS source_file_after
FROM silver_orders b FULL JOIN repaired a ON b.order_id IS NOT DISTINCT FROM a.order_id
WHERE a IS DISTINCT FROM b
