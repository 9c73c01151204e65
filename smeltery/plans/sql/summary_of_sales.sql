-- Any `sales` per customer. The mean is rounded half up in integers, as millionths.
SELECT customer_id, name, email, segment,
       sum(amount)::DECIMAL(20,2) AS total_amount,
       count(order_id) AS order_count,
       ((((sum(amount) * 2000000)::HUGEINT + sign(sum(amount)) * count(*))
         // (2 * count(*)))::DECIMAL(20,0) * 0.000001)::DECIMAL(14,6) AS avg_order_amount,
       max(order_date) AS last_order_date
FROM sales
GROUP BY customer_id, name, email, segment
