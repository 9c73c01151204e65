-- Revenue of a summary that missed the last day, against that of current silver.
-- uses: sales
WITH stale AS (
    WITH raw_customers AS (FROM main.raw_customers WHERE _ingested_at < '2025-03-31 00:00:00+00'),
         raw_orders AS (FROM main.raw_orders WHERE _ingested_at < '2025-03-31 00:00:00+00')
    FROM ({{customer_sales_summary}})
), totals AS (
    SELECT (SELECT coalesce(sum(total_amount), 0) FROM stale)::DECIMAL(30,2) AS gold_total,
           (SELECT coalesce(sum(amount), 0) FROM sales)::DECIMAL(30,2) AS silver_total
)
SELECT *, abs(gold_total - silver_total)::DECIMAL(30,2) AS gap,
       abs(gold_total::DOUBLE - silver_total::DOUBLE) < 0.01 AS passed
FROM totals
