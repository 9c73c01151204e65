-- One row per task attempt, with its reported duration.
SELECT job_id, run_id, task_key, max(execution_duration_seconds) AS took
FROM task_runs
GROUP BY job_id, run_id, task_key, attempt
