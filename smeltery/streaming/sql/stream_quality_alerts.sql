-- The defective share of each feed's rows in each two-day window.
-- uses: delivered_rows
SELECT entity, first_day::TIMESTAMP AT TIME ZONE 'UTC' AS window_start, count(*) AS row_count,
       count(*) FILTER (NOT valid) AS defect_count, defect_count / row_count AS defect_rate,
       5 * defect_count >= row_count AS alert
FROM (SELECT *, unnest([ingest_date - 1, ingest_date]) AS first_day FROM delivered_rows)
GROUP BY entity, first_day
