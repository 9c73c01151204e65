-- The pending orders by segment and age on 31 March.
-- uses: silver_customers, silver_orders
SELECT segment,
       CASE WHEN order_date IS NULL THEN 'unknown' WHEN order_date > '2025-03-31' THEN 'future'
            WHEN order_date >= '2025-03-24' THEN '0_7' WHEN order_date >= '2025-03-01' THEN '8_30'
            ELSE 'over_30' END AS age_band,
       count(*) AS order_count, sum(amount)::DECIMAL(20,2) AS total_amount,
       min(order_date) AS oldest_order_date
FROM silver_orders LEFT JOIN silver_customers USING (customer_id)
WHERE status = 'pending'
GROUP BY segment, age_band
