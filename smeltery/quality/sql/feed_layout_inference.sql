-- Every named column of each feed's files, with the narrowest type that fits all of them.
-- uses: csv_schema_inference
SELECT split_part(file_name, '_', 1) AS entity, column_name,
       CASE string_agg(DISTINCT inferred_type, ' ' ORDER BY inferred_type) FILTER (value_count > 0)
            WHEN 'integer' THEN 'integer' WHEN 'double' THEN 'double'
            WHEN 'double integer' THEN 'double' WHEN 'date' THEN 'date'
            ELSE 'string' END AS inferred_type,
       avg(position) AS mean_position, count(*) AS files, sum(value_count)::BIGINT AS value_count
FROM (FROM csv_schema_inference
      QUALIFY position = min(position) OVER (PARTITION BY file_name, column_name))
WHERE column_name <> ''
GROUP BY entity, column_name
