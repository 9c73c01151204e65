-- The task failures in the 24 hours up to a failure of their run.
SELECT DISTINCT job_id, run_id, task_key, t.period_end_time AS task_failed_at,
       r.period_end_time AS run_failed_at
FROM task_runs t JOIN job_runs r USING (job_id, run_id)
WHERE t.result_state IN ('FAILED', 'TIMED_OUT') AND r.result_state IN ('FAILED', 'TIMED_OUT')
  AND t.period_end_time BETWEEN r.period_end_time - INTERVAL 24 HOURS AND r.period_end_time
