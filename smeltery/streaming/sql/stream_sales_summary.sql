-- The streams end where a rebuild does.
-- uses: customer_sales_summary
FROM customer_sales_summary
