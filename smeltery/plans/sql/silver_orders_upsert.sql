-- Merging in batches ends where a rebuild does.
-- uses: silver_orders
FROM silver_orders
