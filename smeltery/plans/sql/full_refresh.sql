-- Each order file's rows as loaded incrementally, against those of its newest version.
-- uses: incrementally_loaded, bronze_orders
WITH loaded AS (
    SELECT order_id, customer_id, amount, status, order_date, _source_file
    FROM incrementally_loaded WHERE entity = 'orders'
), differing AS (
    (FROM loaded EXCEPT ALL FROM bronze_orders) UNION (FROM bronze_orders EXCEPT ALL FROM loaded)
)
SELECT _source_file, count(*) FILTER (NOT reloaded) AS rows_before,
       count(*) FILTER (reloaded) AS rows_after,
       _source_file IN (SELECT _source_file FROM differing) AS changed
FROM (SELECT _source_file, false AS reloaded FROM loaded
      UNION ALL SELECT _source_file, true FROM bronze_orders)
GROUP BY _source_file
