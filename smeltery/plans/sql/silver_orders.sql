-- The latest row of each order, if its amount is positive.
-- uses: ranked_orders
SELECT * EXCLUDE (place) FROM ranked_orders WHERE place = 1 AND amount > 0
