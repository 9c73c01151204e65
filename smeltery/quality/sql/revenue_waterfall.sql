-- Each order file's rows and amounts by the stage at which they stop.
-- uses: silver_customers, ranked_orders
SELECT _source_file,
       CASE WHEN place > 1 THEN 'superseded'
            WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
            WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN customer_id IN (SELECT customer_id FROM silver_customers) THEN 'in_summary'
            ELSE 'no_customer' END AS stage,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_amount
FROM ranked_orders
GROUP BY _source_file, stage
