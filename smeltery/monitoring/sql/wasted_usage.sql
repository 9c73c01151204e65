-- Each job's usage, and the parts of it in failed runs and in runs without a known result.
-- uses: job_run_durations
WITH records AS (
    SELECT u.usage_metadata.job_id AS job_id, u.run_id, coalesce(usage_quantity, 0) AS quantity,
           result_state IN ('FAILED', 'TIMED_OUT', 'CANCELLED') AS wasted
    FROM billing_usage u
    LEFT JOIN job_run_durations r ON r.job_id = u.usage_metadata.job_id AND r.run_id = u.run_id
    WHERE u.usage_metadata.job_id IS NOT NULL
)
SELECT job_id, sum(quantity)::DECIMAL(28,6) AS total_usage,
       sum(if(wasted, quantity, 0))::DECIMAL(28,6) AS wasted_usage,
       sum(if(wasted IS NULL, quantity, 0))::DECIMAL(28,6) AS unresolved_usage,
       count(DISTINCT run_id) FILTER (wasted) AS wasted_runs
FROM records
GROUP BY job_id
