-- The usage of the chosen jobs and flows per day since 1 March.
SELECT usage_date, sum(usage_quantity)::DECIMAL(28,6) AS total_usage
FROM billing_usage
WHERE usage_date >= '2025-03-01'
  AND (usage_metadata.job_id IN ('900000000000101', '900000000000202', '900000000000303')
       OR usage_metadata.dlt_pipeline_id = 'f10a0000-0000-4000-8000-000000000001')
GROUP BY ALL
ORDER BY ALL
