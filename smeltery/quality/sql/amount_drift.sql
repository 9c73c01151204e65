-- The population stability index of each order file's amounts against all other files'.
WITH banded AS (
    SELECT _source_file,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 0 WHEN amount <= 0 THEN 1
                WHEN amount <= 100 THEN 2 WHEN amount <= 500 THEN 3 WHEN amount <= 1000 THEN 4
                WHEN amount <= 5000 THEN 5 ELSE 6 END AS own_band,
           unnest(range(7)) AS band
    FROM raw_orders
), counts AS (
    SELECT _source_file, band, count(*) AS row_count, count(*) FILTER (band = own_band) AS in_band
    FROM banded GROUP BY _source_file, band
), shares AS (
    SELECT _source_file, row_count, (in_band + 1) / (row_count + 7) AS p,
           (sum(in_band) OVER w - in_band + 1) / (sum(row_count) OVER w - row_count + 7) AS q
    FROM counts WINDOW w AS (PARTITION BY band)
)
SELECT _source_file, row_count, sum((p - q) * ln(p / q)) AS stability_index,
       stability_index > 0.25 AS drifted
FROM shares
GROUP BY _source_file, row_count
