-- Each day between a feed's first and last file, and how its file arrived.
-- uses: delivered_rows
WITH dated AS (
    SELECT entity, ingest_date,
           TRY_CAST(regexp_replace(regexp_extract(_source_file, '^' || entity || '_([0-9]{8})', 1),
                                   '(....)(..)(..)', '\1-\2-\3') AS DATE) AS delivery_date
    FROM delivered_rows
), days AS (
    SELECT entity, unnest(generate_series(min(delivery_date), max(delivery_date),
                                          INTERVAL 1 DAY))::DATE AS delivery_date
    FROM dated GROUP BY entity
)
SELECT entity, delivery_date, count(ingest_date) AS row_count,
       (min(ingest_date) - delivery_date)::INT AS delay_days,
       CASE WHEN row_count = 0 THEN 'missing' WHEN delay_days > 0 THEN 'late'
            ELSE 'on_time' END AS state
FROM days LEFT JOIN dated USING (entity, delivery_date)
GROUP BY entity, delivery_date
