-- The runs at whose start more runs of the job were active than it allowed.
-- uses: job_run_durations
FROM (
    SELECT job_id, run_id, started_at,
           (SELECT count(*) FROM job_run_durations o
            WHERE o.job_id = r.job_id
              AND o.started_at <= r.started_at AND r.started_at < o.ended_at) AS active_runs,
           (SELECT coalesce(last(max_concurrent_runs ORDER BY change_time), 1) FROM job_versions v
            WHERE v.job_id = r.job_id AND change_time <= r.started_at) AS run_limit
    FROM job_run_durations r
    WHERE ended_at > started_at
)
WHERE active_runs > run_limit
