-- The customers with more than 0.15% of the delivered order rows that name one.
SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY estimated_rows > 0.0015::DOUBLE * total_rows
