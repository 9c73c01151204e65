-- Each data line with the agreed columns of either feed, as text and parsed.
-- uses: split_lines
SELECT *, file_name AS _source_file,
       nullif(fields[list_position(header, 'order_id')], '') AS order_id,
       nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(header, 'name')], '') AS name,
       nullif(fields[list_position(header, 'email')], '') AS email,
       nullif(fields[list_position(header, 'segment')], '') AS segment,
       nullif(fields[list_position(header, 'status')], '') AS status,
       nullif(fields[list_position(header, 'amount')], '') AS amount_text,
       nullif(fields[list_position(header, 'order_date')], '') AS date_text,
       CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(date_text AS DATE) END AS order_date
FROM split_lines
WHERE is_data
