-- Sales per customer.
-- uses: sales
FROM ({{summary_of_sales}})
