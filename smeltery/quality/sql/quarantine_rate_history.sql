-- The quarantine check, computed afresh over the rows known at the end of each ingest day.
-- uses: delivered_rows
WITH known AS (
    SELECT d.entity, d.ingest_date, count(*) AS copies, arg_min(valid, place) AS valid
    FROM (SELECT DISTINCT entity, ingest_date FROM delivered_rows) d
    JOIN delivered_rows r ON r.entity = d.entity AND r.ingest_date <= d.ingest_date
    GROUP BY d.entity, d.ingest_date, record_id
)
SELECT entity, ingest_date, sum(copies)::BIGINT AS bronze_rows,
       bronze_rows - count(*) AS superseded_rows, count(*) FILTER (NOT valid) AS dropped_rows,
       count(*) FILTER (valid) AS silver_rows, 1 - silver_rows / bronze_rows AS quarantine_rate,
       quarantine_rate < 0.2 AS passed
FROM known
GROUP BY entity, ingest_date
