-- The runs without a result that were last seen over two hours before the end of the log.
SELECT job_id, run_id, min(period_start_time) AS started_at, max(period_end_time) AS last_seen_at,
       ((SELECT epoch_us(max(period_end_time)) FROM job_runs) - epoch_us(last_seen_at)) / 1e6
           AS silent_seconds
FROM job_runs
GROUP BY job_id, run_id
HAVING count(result_state) = 0
   AND last_seen_at < (SELECT max(period_end_time) FROM job_runs) - INTERVAL 2 HOURS
