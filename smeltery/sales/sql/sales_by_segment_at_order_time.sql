-- Sales by the customer's segment on the order date and by the segment now.
-- uses: sales, customer_history_merge
WITH versions AS (
    SELECT customer_id, segment,
           CASE WHEN valid_from > min(valid_from) OVER (PARTITION BY customer_id)
                THEN (valid_from AT TIME ZONE 'UTC')::DATE ELSE '-infinity' END AS first_day,
           coalesce((valid_to AT TIME ZONE 'UTC')::DATE, 'infinity') AS end_day
    FROM customer_history_merge
)
SELECT v.segment AS segment_then, s.segment AS segment_now, count(*) AS sale_count,
       count(DISTINCT s.customer_id) AS customer_count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM sales s JOIN versions v ON s.customer_id = v.customer_id
WHERE coalesce(order_date, '-infinity') >= first_day AND coalesce(order_date, '-infinity') < end_day
GROUP BY 1, 2
