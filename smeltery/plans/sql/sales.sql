-- The completed clean orders of clean customers.
-- uses: silver_customers, silver_orders
SELECT customer_id, name, email, segment, order_id, amount, order_date
FROM silver_orders JOIN silver_customers USING (customer_id)
WHERE status = 'completed'
