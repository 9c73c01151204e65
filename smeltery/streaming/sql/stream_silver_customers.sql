-- The stream ends where a rebuild does.
-- uses: silver_customers
FROM silver_customers
