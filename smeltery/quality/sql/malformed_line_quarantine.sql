-- The data lines that do not fit their header or their types.
-- uses: parsed_lines
SELECT file_name, line_no,
       CASE WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN entity <> 'orders' THEN NULL
            WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
            WHEN date_text IS NOT NULL AND order_date IS NULL THEN 'bad_date' END AS reason,
       line_text
FROM parsed_lines
WHERE reason IS NOT NULL
