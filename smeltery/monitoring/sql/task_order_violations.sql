-- The tasks that started before a direct dependency had ended.
WITH spans AS (
    SELECT job_id, run_id, task_key, min(period_start_time) AS began, max(period_end_time) AS ended
    FROM task_runs WHERE result_state IS DISTINCT FROM 'SKIPPED' GROUP BY ALL
)
SELECT job_id, run_id, t.task_key, u.task_key AS upstream_key,
       (epoch_us(u.ended) - epoch_us(t.began)) / 1e6 AS early_seconds
FROM (FROM spans JOIN job_tasks USING (job_id, task_key)) t JOIN spans u USING (job_id, run_id)
WHERE list_contains(depends_on, u.task_key) AND u.task_key <> t.task_key AND t.began < u.ended
