-- Sales by segment and month, by either alone, and overall.
-- uses: sales
SELECT ['segment_month', 'segment', 'month', 'all'][grouping(segment, order_month) + 1] AS grain,
       segment, order_month, count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount)::DECIMAL(20,2) AS total_amount
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM sales)
GROUP BY CUBE (segment, order_month)
HAVING count(*) > 0
