-- Each filled added field, with its column's type after its own load and after the last.
WITH landing_lines AS (
    FROM evolving_lines
), cells AS (
    SELECT *, fields[list_position(header, column_name)] AS cell,
           (landed_at >= '2025-02-01 00:00:00+00')::INT
           + (landed_at >= '2025-03-01 00:00:00+00')::INT AS run
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM ({{parsed_lines}}))
    WHERE cell <> '' AND NOT list_contains(
        if(entity = 'customers', ['', 'customer_id', 'name', 'email', 'segment'],
           ['', 'order_id', 'customer_id', 'amount', 'status', 'order_date']), column_name)
), fitting AS (
    -- One bit for each type that a field fits: 1 integer, 2 double, 4 date.
    SELECT *, CASE WHEN regexp_full_match(cell, '-?[0-9]+')
                   THEN if(TRY_CAST(cell AS BIGINT) IS NULL, 0, 3)
                   WHEN regexp_full_match(cell, '-?[0-9]+\.[0-9]+') THEN 2
                   WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND TRY_CAST(cell AS DATE) IS NOT NULL THEN 4
                   ELSE 0 END AS fits,
           MAP {3: 'integer', 2: 'double', 4: 'date', 0: 'string'} AS type_of
    FROM cells
), typed AS (
    SELECT *,
           type_of[bit_and(fits) OVER (PARTITION BY entity, column_name ORDER BY run)]
               AS loaded_type,
           type_of[bit_and(fits) OVER (PARTITION BY entity, column_name)] AS final_type
    FROM fitting
)
SELECT _source_file, if(entity = 'customers', customer_id, order_id) AS record_id, column_name,
       loaded_type, final_type,
       if(final_type = 'integer', cell, NULL)::BIGINT AS integer_value,
       if(final_type = 'double', cell, NULL)::DOUBLE AS double_value,
       if(final_type = 'date', cell, NULL)::DATE AS date_value,
       if(final_type = 'string', cell, NULL) AS string_value
FROM typed
