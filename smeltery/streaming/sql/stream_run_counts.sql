-- The distinct results of the matching jobs per day.
SELECT (period_end_time AT TIME ZONE 'UTC')::DATE AS end_date, result_state,
       count(DISTINCT (job_id, run_id, period_end_time)) AS run_count,
       max(period_end_time) AS last_ended_at
FROM job_runs
WHERE result_state IS NOT NULL
  AND job_id IN (SELECT job_id FROM job_versions WHERE contains(name, 'ETL'))
GROUP BY ALL
