-- The lines that each rewritten feed file gained and lost since its first version.
-- uses: landed_lines
WITH earliest AS (
    SELECT file_name, line_text FROM landing_lines
    QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name)
), newest AS (
    SELECT file_name, line_text FROM landed_lines
), gained AS (FROM newest EXCEPT ALL FROM earliest),
lost AS (FROM earliest EXCEPT ALL FROM newest)
SELECT file_name, count(DISTINCT landed_at) AS versions, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       (SELECT count(*) FROM gained WHERE gained.file_name = l.file_name) AS added_lines,
       (SELECT count(*) FROM lost WHERE lost.file_name = l.file_name) AS removed_lines
FROM landing_lines l
WHERE file_name IN (SELECT file_name FROM landed_lines WHERE entity IS NOT NULL)
GROUP BY file_name
HAVING versions > 1
