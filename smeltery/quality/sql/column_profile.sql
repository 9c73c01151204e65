-- Nulls, distinct values, the commonest value, blanks and the longest text of each column.
WITH cells AS (
    SELECT 'customers' AS entity,
           unnest(['customer_id', 'name', 'email', 'segment']) AS column_name,
           unnest([customer_id, name, email, segment]) AS cell
    FROM raw_customers
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'customer_id', 'amount', 'status', 'order_date']),
           unnest([order_id, customer_id, if(amount = 0, '0', amount::VARCHAR), status,
                   order_date::VARCHAR])
    FROM raw_orders
), layout AS (
    SELECT 'customers' AS entity, unnest(['customer_id', 'name', 'email', 'segment']) AS column_name
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'customer_id', 'amount', 'status', 'order_date'])
)
SELECT entity, column_name, count(copies) AS row_count, count(copies) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_value_count,
       CASE WHEN column_name NOT IN ('amount', 'order_date')
            THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN column_name NOT IN ('amount', 'order_date')
            THEN max(length(cell))::INT END AS max_length
FROM layout
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY entity, column_name, cell) AS copies FROM cells)
    USING (entity, column_name)
GROUP BY entity, column_name
