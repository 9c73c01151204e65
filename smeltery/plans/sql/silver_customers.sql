-- The latest row of each customer, if it has an email.
-- uses: ranked_customers
SELECT * EXCLUDE (place) FROM ranked_customers WHERE place = 1 AND email <> ''
