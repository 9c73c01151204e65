-- The clean orders by the days from their date to their first delivery.
-- uses: silver_orders
SELECT ((first_at AT TIME ZONE 'UTC')::DATE - order_date)::INT AS lag_days,
       count(*) AS order_count, sum(amount)::DECIMAL(20,2) AS total_amount,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM silver_orders
JOIN (SELECT order_id, min(_ingested_at) AS first_at FROM raw_orders GROUP BY 1) USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY lag_days
