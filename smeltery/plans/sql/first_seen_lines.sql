-- Each file as the first of two loads that saw it found it; the first load is on 21 March.
WITH staged AS (SELECT *, landed_at < '2025-03-21 00:00:00+00' AS early FROM main.landing_lines)
SELECT * EXCLUDE (early)
FROM staged
QUALIFY rank() OVER (PARTITION BY file_name ORDER BY early DESC, landed_at DESC) = 1
