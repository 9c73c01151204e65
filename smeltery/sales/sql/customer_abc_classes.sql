-- All customers ranked by revenue and classed by the share held by those before them.
-- uses: customer_sales_summary
SELECT customer_id, total_amount, sales_rank, so_far::DOUBLE / everyone AS cumulative_share,
       CASE WHEN (so_far - total_amount) * 100 < everyone * 80 THEN 'A'
            WHEN (so_far - total_amount) * 100 < everyone * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER w AS sales_rank, sum(total_amount) OVER w AS so_far,
           sum(total_amount) OVER () AS everyone
    FROM customer_sales_summary WINDOW w AS (ORDER BY total_amount DESC, customer_id)
)
