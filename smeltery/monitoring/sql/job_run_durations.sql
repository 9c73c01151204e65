-- One row per run, with the last result that it reported.
SELECT job_id, run_id, min(period_start_time) AS started_at, max(period_end_time) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       last(result_state ORDER BY period_end_time, result_state)
           FILTER (result_state IS NOT NULL) AS result_state
FROM job_runs
GROUP BY job_id, run_id
