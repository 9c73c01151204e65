-- The columns whose position in a file's header is not the agreed one.
-- uses: split_lines
WITH files AS (
    SELECT file_name, coalesce(header, []) AS header,
           if(entity = 'customers', ['customer_id', 'name', 'email', 'segment'],
              ['order_id', 'customer_id', 'amount', 'status', 'order_date']) AS layout
    FROM (SELECT DISTINCT file_name, entity FROM landed_lines WHERE entity IS NOT NULL)
    LEFT JOIN (SELECT file_name, header FROM split_lines WHERE NOT is_data) USING (file_name)
), positions AS (
    SELECT file_name, column_name, list_position(layout, column_name) AS expected_position,
           list_position(header, column_name) AS actual_position
    FROM (SELECT *, unnest(list_distinct(layout || header)) AS column_name FROM files)
)
SELECT file_name, column_name,
       CASE WHEN expected_position IS NULL THEN 'added'
            WHEN actual_position IS NULL THEN 'missing' ELSE 'moved' END AS drift,
       expected_position, actual_position
FROM positions
WHERE column_name <> '' AND expected_position IS DISTINCT FROM actual_position
