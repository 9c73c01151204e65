-- The clean customers without a completed order, and their other orders.
-- uses: silver_customers, silver_orders
SELECT customer_id, segment, count(*) FILTER (status = 'pending') AS pending_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(amount) - pending_orders - cancelled_orders AS other_orders
FROM silver_customers LEFT JOIN silver_orders USING (customer_id)
GROUP BY customer_id, segment
HAVING count(*) FILTER (status = 'completed') = 0
