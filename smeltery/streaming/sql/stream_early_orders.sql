-- The orders first seen before their customer, and whether it followed within seven days.
WITH pairs AS (
    SELECT order_id, customer_id, min(_ingested_at) AS order_seen_at
    FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), arrivals AS (
    SELECT customer_id, min(_ingested_at) AS arrival FROM raw_customers GROUP BY ALL
)
SELECT order_id, customer_id, order_seen_at,
       CASE WHEN arrival <= order_seen_at + INTERVAL 168 HOURS THEN arrival END AS customer_seen_at,
       if(customer_seen_at IS NULL, 'unmatched', 'matched') AS outcome
FROM pairs LEFT JOIN arrivals USING (customer_id)
WHERE arrival IS NULL OR arrival > order_seen_at
