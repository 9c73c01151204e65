-- The least-squares line through each task's successful durations by day.
WITH sums AS (
    SELECT job_id, task_key, count(*) AS points, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
           sum(x * y) AS sxy
    FROM (SELECT DISTINCT *, (period_start_time AT TIME ZONE 'UTC')::DATE - DATE '2025-03-31' AS x,
                 execution_duration_seconds::HUGEINT AS y
          FROM task_runs WHERE result_state = 'SUCCEEDED' AND y IS NOT NULL)
    GROUP BY job_id, task_key
    HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
)
SELECT job_id, task_key, points,
       (points * sxy - sx * sy) / (points * sxx - sx * sx) AS seconds_per_day,
       (sy - seconds_per_day * sx) / points AS current_seconds,
       current_seconds + 30 * seconds_per_day AS projected_seconds
FROM sums
