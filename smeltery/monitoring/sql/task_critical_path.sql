-- Each run's heaviest chain of tasks. A chain with more tasks than the run has shows a cycle.
-- uses: task_attempts
WITH RECURSIVE times AS (
    SELECT job_id, run_id, task_key, sum(greatest(coalesce(took, 0), 0))::BIGINT AS took,
           count(*) OVER (PARTITION BY job_id, run_id) AS task_count
    FROM task_attempts GROUP BY job_id, run_id, task_key
), steps AS (
    SELECT times.*, unnest(depends_on) AS upstream
    FROM times JOIN job_tasks USING (job_id, task_key)
), chains AS (
    SELECT job_id, run_id, task_key AS upstream, took AS so_far, 1 AS tasks FROM times
    UNION
    SELECT job_id, run_id, task_key, max(so_far + took), tasks + 1
    FROM chains JOIN steps USING (job_id, run_id, upstream)
    WHERE tasks <= task_count
    GROUP BY job_id, run_id, task_key, tasks
)
SELECT job_id, run_id, task_count, sum(took)::BIGINT AS total_seconds,
       CASE WHEN tasks <= task_count THEN so_far END AS critical_seconds
FROM times
JOIN (SELECT job_id, run_id, max(so_far) AS so_far, max(tasks) AS tasks FROM chains GROUP BY ALL)
    USING (job_id, run_id)
GROUP BY job_id, run_id, task_count, tasks, so_far
