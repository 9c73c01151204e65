-- The first six lines of the files of each feed's last landing day.
-- uses: landed_lines
SELECT file_name, line_no, entity, line_text
FROM landed_lines
WHERE entity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 6
    AND rank() OVER (PARTITION BY entity ORDER BY (landed_at AT TIME ZONE 'UTC')::DATE DESC) = 1
