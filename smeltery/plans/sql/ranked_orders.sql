-- Every delivered order row with its place among its key's rows, 1 being the latest.
-- uses: typed_orders
SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY _ingested_at DESC, _source_file DESC, customer_id DESC NULLS LAST,
             amount DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST
) AS place
FROM typed_orders
