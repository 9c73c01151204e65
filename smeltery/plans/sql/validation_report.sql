-- The verdicts and figures of the three checks, with their wording.
-- uses: customer_sales_summary
WITH counts AS (
    SELECT (SELECT count(*) FROM customer_sales_summary) AS gold_rows,
           (SELECT count(*) FROM raw_customers) AS customers_in,
           (SELECT count(*) FROM silver_customers) AS customers_out,
           (SELECT count(*) FROM raw_orders) AS orders_in,
           (SELECT count(*) FROM silver_orders) AS orders_out,
           (SELECT coalesce(sum(total_amount), 0) FROM customer_sales_summary) AS gold,
           (SELECT coalesce(sum(amount), 0) FROM sales) AS silver
), figures AS (
    SELECT *, if(customers_in > 0, 1 - customers_out / customers_in, 0) AS customers_lost,
              if(orders_in > 0, 1 - orders_out / orders_in, 0) AS orders_lost
    FROM counts
)
SELECT 'gold_not_empty' AS check_name, gold_rows > 0 AS passed, gold_rows::DOUBLE AS first_value,
       NULL::DOUBLE AS second_value, gold_rows || ' rows' AS detail
FROM figures
UNION ALL
SELECT 'quarantine_rate', customers_lost < 0.2 AND orders_lost < 0.2, customers_lost, orders_lost,
       format('customers lost {}% ({} of {} rows kept), orders lost {}% ({} of {} rows kept)',
              (customers_lost * 100)::VARCHAR::DECIMAL(9,1)::VARCHAR, customers_out, customers_in,
              (orders_lost * 100)::VARCHAR::DECIMAL(9,1)::VARCHAR, orders_out, orders_in)
FROM figures
UNION ALL
SELECT 'totals_match', abs(gold::DOUBLE - silver::DOUBLE) < 0.01, gold::DOUBLE, silver::DOUBLE,
       format('gold has {}, silver has {}, the gap is {}00',
              gold::VARCHAR, silver::VARCHAR, abs(gold - silver)::VARCHAR)
FROM figures
