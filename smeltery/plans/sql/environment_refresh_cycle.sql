-- The status before the last week, twice with everything, and without one day's orders.
SELECT 1 AS stage, * FROM (
    WITH delivered_customers AS (FROM raw_customers WHERE _ingested_at < '2025-03-25 00:00:00+00'),
         delivered_orders AS (FROM raw_orders WHERE _ingested_at < '2025-03-25 00:00:00+00')
    FROM ({{daily_status}})
)
UNION ALL
SELECT unnest([2, 3]), * FROM (
    WITH delivered_customers AS (FROM raw_customers), delivered_orders AS (FROM raw_orders)
    FROM ({{daily_status}})
)
UNION ALL
SELECT 4, * FROM (
    WITH delivered_customers AS (FROM raw_customers),
         delivered_orders AS (
             FROM raw_orders WHERE (_ingested_at AT TIME ZONE 'UTC')::DATE <> '2025-02-12'
         )
    FROM ({{daily_status}})
)
ORDER BY stage
