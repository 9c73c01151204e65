-- The data lines that two incremental loads bring, with the number of the load.
WITH landing_lines AS ({{first_seen_lines}})
SELECT *, if(landed_at < '2025-03-21 00:00:00+00', 1, 2) AS load_run FROM ({{parsed_lines}})
