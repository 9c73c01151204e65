-- The clean orders of each customer id that has no clean customer.
-- uses: silver_customers, silver_orders
SELECT customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'dropped_customer'
            ELSE 'unknown_customer' END AS reason,
       count(*) AS orphan_orders, count(*) FILTER (status = 'completed') AS completed_orders,
       coalesce(sum(amount) FILTER (status = 'completed'), 0)::DECIMAL(20,2) AS lost_amount
FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
GROUP BY customer_id
