-- The name, narrowest type and number of values of each column of each feed file.
-- uses: split_lines
WITH cells AS (
    SELECT file_name, position, header[position] AS column_name,
           CASE WHEN is_data THEN nullif(fields[position], '') END AS cell
    FROM (SELECT *, unnest(range(1, len(header) + 1))::INT AS position FROM split_lines)
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
                 AND count(TRY_CAST(cell AS DATE)) = count(cell) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM cells
GROUP BY file_name, position, column_name
