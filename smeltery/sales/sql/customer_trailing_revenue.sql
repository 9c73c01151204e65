-- Each customer's revenue per day, over the trailing 30 days and to date.
-- uses: sales
SELECT DISTINCT customer_id, order_date,
       (sum(amount) OVER (PARTITION BY customer_id, order_date))::DECIMAL(20,2) AS day_amount,
       (sum(amount) OVER recent)::DECIMAL(20,2) AS trailing_amount,
       count(*) OVER recent AS trailing_sales,
       (sum(amount) OVER to_date)::DECIMAL(20,2) AS running_amount
FROM sales
WHERE order_date IS NOT NULL
WINDOW to_date AS (PARTITION BY customer_id ORDER BY order_date),
       recent AS (PARTITION BY customer_id ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING)
