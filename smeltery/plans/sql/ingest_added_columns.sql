-- Each filled field of the order files under a header name beyond the agreed ones.
-- uses: parsed_lines
SELECT _source_file, order_id, column_name,
       fields[list_position(header, column_name)] AS column_value
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM parsed_lines)
WHERE entity = 'orders' AND column_value <> ''
  AND column_name NOT IN ('', 'order_id', 'customer_id', 'amount', 'status', 'order_date')
