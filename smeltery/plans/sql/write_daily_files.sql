-- The rows and the text length of each feed's delivery of each day.
SELECT 'customers_' || strftime(_ingested_at AT TIME ZONE 'UTC', '%Y%m%d') AS delivery,
       count(*) AS row_count,
       sum(length(concat(customer_id, name, email, segment)))::BIGINT AS text_length
FROM raw_customers GROUP BY 1
UNION ALL
SELECT 'orders_' || strftime(_ingested_at AT TIME ZONE 'UTC', '%Y%m%d'), count(*),
       sum(length(concat(order_id, customer_id, status)))::BIGINT
FROM raw_orders GROUP BY 1
