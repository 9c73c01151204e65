-- The buyers and sales of each weekly cohort in each later week.
-- uses: sales
WITH weekly AS (
    SELECT customer_id, amount, date_trunc('week', order_date)::DATE AS sale_week,
           min(sale_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM sales WHERE order_date IS NOT NULL
)
SELECT cohort_week, ((sale_week - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(amount)::DECIMAL(20,2) AS total_amount
FROM weekly
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weekly GROUP BY 1)
    USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
