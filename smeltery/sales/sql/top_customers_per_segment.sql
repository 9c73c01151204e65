-- The ten largest customers of each segment.
-- uses: customer_sales_summary
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY total_amount DESC, customer_id))::INT
           AS sales_rank,
       customer_id, name, total_amount,
       total_amount::DOUBLE / sum(total_amount) OVER (PARTITION BY segment) AS segment_share
FROM customer_sales_summary
QUALIFY sales_rank <= 10
