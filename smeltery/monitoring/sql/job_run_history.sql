-- The closing log rows of the last 30 days, once per matching name of their job.
SELECT (period_start_time AT TIME ZONE 'UTC')::DATE AS run_date, result_state, count(*) AS run_count
FROM job_runs
JOIN (SELECT job_id FROM job_versions WHERE contains(name, 'ETL') GROUP BY job_id, name)
    USING (job_id)
WHERE result_state IS NOT NULL AND period_start_time >= '2025-03-01 12:00:00+00'
GROUP BY ALL
ORDER BY ALL
