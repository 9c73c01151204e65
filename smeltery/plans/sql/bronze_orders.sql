-- One typed row per data line of the order files.
-- uses: parsed_lines
SELECT order_id, customer_id, amount, status, order_date, _source_file
FROM parsed_lines
WHERE entity = 'orders'
