-- The reported task durations of the orchestration jobs in the last 30 days.
SELECT (period_start_time AT TIME ZONE 'UTC')::DATE AS run_date, task_key,
       execution_duration_seconds
FROM task_runs
WHERE job_id IN (SELECT job_id FROM job_versions WHERE name LIKE '%ETL%Orchestration%')
  AND period_start_time >= '2025-03-01 12:00:00+00' AND execution_duration_seconds IS NOT NULL
ORDER BY ALL
