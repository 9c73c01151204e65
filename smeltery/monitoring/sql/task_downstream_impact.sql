-- The tasks that each task blocks, with the least number of steps.
WITH RECURSIVE edges AS (
    SELECT job_id, a.task_key AS via, b.task_key AS next_key, task_count
    FROM (SELECT *, count(*) OVER (PARTITION BY job_id) AS task_count FROM job_tasks) a
    JOIN job_tasks b USING (job_id)
    WHERE list_contains(b.depends_on, a.task_key)
), walk AS (
    SELECT job_id, via AS task_key, next_key AS via, 1 AS steps FROM edges
    UNION
    SELECT job_id, task_key, next_key, steps + 1 FROM walk JOIN edges USING (job_id, via)
    WHERE steps < task_count
)
SELECT job_id, task_key, via AS blocked_key, min(steps) AS distance
FROM walk
WHERE via <> task_key
GROUP BY ALL
