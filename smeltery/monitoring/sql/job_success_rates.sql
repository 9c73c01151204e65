-- Each job's share of successes in the last 30 days, and how long they took.
-- uses: job_run_durations
WITH jobs AS (
    SELECT job_id, count(*) AS finished_runs,
           count(*) FILTER (result_state = 'SUCCEEDED') AS succeeded_runs,
           list_sort(list(duration_seconds) FILTER (result_state = 'SUCCEEDED')) AS durations
    FROM job_run_durations
    WHERE result_state IS NOT NULL AND started_at >= '2025-03-01 12:00:00+00'
    GROUP BY job_id
)
SELECT job_id,
       (SELECT last(name ORDER BY change_time) FROM job_versions v WHERE v.job_id = jobs.job_id)
           AS job_name,
       finished_runs, succeeded_runs, succeeded_runs / finished_runs AS success_rate,
       durations[ceil(succeeded_runs / 2)::BIGINT] AS p50_seconds,
       durations[ceil(95 * succeeded_runs / 100)::BIGINT] AS p95_seconds
FROM jobs
