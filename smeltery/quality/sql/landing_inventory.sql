-- The size and the rows of each landed file.
-- uses: landed_lines
SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, count(*) - 1 AS row_count
FROM landed_lines
GROUP BY file_name
ORDER BY file_name
