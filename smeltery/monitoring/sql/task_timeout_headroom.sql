-- How close the attempts of each limited task came to its timeout.
-- uses: task_attempts
SELECT job_id, task_key, timeout_seconds, count(took) AS attempts,
       count(*) FILTER (took >= 0.8 * timeout_seconds) AS near_timeout,
       count(*) FILTER (took >= timeout_seconds) AS at_timeout,
       max(took) AS max_seconds, timeout_seconds - max(took) AS headroom_seconds
FROM job_tasks LEFT JOIN task_attempts USING (job_id, task_key)
WHERE timeout_seconds > 0
GROUP BY job_id, task_key, timeout_seconds
