-- The orders dated at most two days after one of the same customer and amount.
-- uses: silver_orders
SELECT order_id, lag(order_id) OVER w AS previous_order_id, customer_id, amount,
       (order_date - lag(order_date) OVER w)::INT AS days_apart
FROM silver_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, amount ORDER BY order_date, order_id)
QUALIFY days_apart <= 2
