-- The lines of each file's newest version, with the file's feed, if it has one.
SELECT *, CASE WHEN file_name GLOB 'customers_*.csv' THEN 'customers'
               WHEN file_name GLOB 'orders_*.csv' THEN 'orders' END AS entity
FROM landing_lines
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)
