-- The attempts after the first of each task that had any.
SELECT job_id, task_key, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (attempt > 1) AS retried_runs,
       count(DISTINCT run_id) FILTER (attempt > 1 AND succeeded) AS rescued_runs,
       count(*) FILTER (attempt > 1) AS retries,
       coalesce(sum(took) FILTER (attempt > 1), 0)::BIGINT AS retry_seconds
FROM (
    SELECT job_id, run_id, task_key, attempt, max(execution_duration_seconds) AS took,
           bool_or(result_state = 'SUCCEEDED') AS succeeded
    FROM task_runs GROUP BY ALL
)
GROUP BY job_id, task_key
HAVING retries > 0
