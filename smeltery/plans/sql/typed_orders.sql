-- Every delivered order row, with the amount rounded to cents as its shortest form reads.
SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(10,2)) AS amount)
FROM raw_orders
