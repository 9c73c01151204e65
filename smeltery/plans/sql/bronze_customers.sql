-- One row per data line of the customer files.
-- uses: parsed_lines
SELECT customer_id, name, email, segment, _source_file FROM parsed_lines WHERE entity = 'customers'
