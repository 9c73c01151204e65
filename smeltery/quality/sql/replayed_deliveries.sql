-- How many of its distinct records each order file shares with the file that first had them.
WITH held AS (
    SELECT DISTINCT * EXCLUDE (_ingested_at), first_value(_source_file) OVER (
        PARTITION BY order_id, customer_id, amount, status, order_date
        ORDER BY _ingested_at, _source_file
    ) AS origin_file
    FROM raw_orders
)
SELECT _source_file, origin_file, count(*) AS shared_records, file_records,
       count(*) / file_records AS shared_share
FROM (SELECT *, count(*) OVER (PARTITION BY _source_file) AS file_records FROM held)
WHERE origin_file <> _source_file
GROUP BY _source_file, origin_file, file_records
