-- The summary worked out afresh for every ingest day, with equal neighbouring days joined to spans.
-- uses: ranked_customers, ranked_orders
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number,
           lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE AS day FROM raw_customers
          UNION SELECT (_ingested_at AT TIME ZONE 'UTC')::DATE FROM raw_orders)
), customers_then AS (
    SELECT day, customer_id, email
    FROM ranked_customers JOIN days ON (_ingested_at AT TIME ZONE 'UTC')::DATE <= day
    QUALIFY place = min(place) OVER (PARTITION BY day, customer_id)
), orders_then AS (
    FROM ranked_orders JOIN days ON (_ingested_at AT TIME ZONE 'UTC')::DATE <= day
    QUALIFY place = min(place) OVER (PARTITION BY day, order_id)
), summaries AS (
    SELECT customer_id, day, number, next_day, sum(amount)::DECIMAL(20,2) AS total_amount,
           count(order_id) AS order_count, max(order_date) AS last_order_date
    FROM orders_then JOIN customers_then USING (day, customer_id)
    WHERE email <> '' AND amount > 0 AND status = 'completed'
    GROUP BY ALL
)
SELECT customer_id, min(day) AS valid_from, last(next_day ORDER BY day) AS valid_to,
       total_amount, order_count, last_order_date
FROM (SELECT *, number - row_number() OVER (
          PARTITION BY customer_id, total_amount, order_count, last_order_date ORDER BY day) AS span
      FROM summaries)
GROUP BY customer_id, total_amount, order_count, last_order_date, span
