-- The rows of each order file after two undisturbed incremental loads.
-- uses: incrementally_loaded
SELECT _source_file, load_run, count(*) AS row_count, count(DISTINCT order_id) AS order_ids
FROM incrementally_loaded
WHERE entity = 'orders'
GROUP BY _source_file, load_run
