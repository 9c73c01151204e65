-- The fields of each line of the feeds' files that is not blank, beside those of its header.
-- uses: landed_lines
SELECT *, string_split(line_text, ',') AS fields,
       string_split(first_value(line_text) OVER in_file, ',') AS header,
       row_number() OVER in_file > 1 AS is_data
FROM (SELECT * REPLACE (if(line_no = min(line_no) OVER (PARTITION BY file_name),
                           regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line_text)
      FROM landed_lines)
WHERE entity IS NOT NULL AND trim(line_text, ' ') <> ''
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
