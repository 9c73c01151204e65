-- Each maximal sequence of a job's failures, and the success that follows it.
-- uses: job_run_durations
WITH decided AS (
    SELECT *, result_state <> 'SUCCEEDED' AS failed,
           row_number() OVER (PARTITION BY job_id ORDER BY started_at, run_id) AS place,
           row_number() OVER (PARTITION BY job_id, failed ORDER BY started_at, run_id) AS among_kind
    FROM job_run_durations WHERE result_state IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT')
), streaks AS (
    SELECT job_id, arg_min(run_id, place) AS first_run_id, min(started_at) AS started_at,
           count(*) AS failed_runs, max(place) + 1 AS next_place
    FROM decided WHERE failed GROUP BY job_id, place - among_kind
)
SELECT s.* EXCLUDE (next_place), d.ended_at AS recovered_at,
       (epoch_us(d.ended_at) - epoch_us(s.started_at)) / 1e6 AS recovery_seconds
FROM streaks s LEFT JOIN decided d ON d.job_id = s.job_id AND d.place = s.next_place
