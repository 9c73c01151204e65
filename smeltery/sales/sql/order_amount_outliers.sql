-- The orders more than ten median deviations from their customer's median.
-- uses: silver_orders
WITH centred AS (
    SELECT *, (amount * 100)::DOUBLE AS cents, median(cents) OVER w AS middle
    FROM silver_orders WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id) QUALIFY count(*) OVER w >= 8
), spread_out AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY customer_id) AS spread FROM centred
)
SELECT order_id, customer_id, amount, middle / 100 AS median_amount,
       spread / 100 AS median_deviation
FROM spread_out
WHERE spread > 0 AND abs(cents - middle) > 10 * spread
