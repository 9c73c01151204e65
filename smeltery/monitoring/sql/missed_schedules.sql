-- The daily runs due from 1 to 30 March, Tokyo time, that started late or never.
WITH days AS (
    SELECT job_id, DATE '2025-03-01' + unnest(range(30))::INT AS schedule_date
    FROM (SELECT DISTINCT job_id FROM job_versions)
), hours AS (
    SELECT *, (SELECT last(schedule_hour ORDER BY change_time) FROM job_versions v
               WHERE v.job_id = days.job_id
                 AND change_time <= schedule_date::TIMESTAMP AT TIME ZONE 'Asia/Tokyo') AS due_hour
    FROM days
), due AS (
    SELECT job_id, schedule_date,
           (schedule_date + to_hours(due_hour)) AT TIME ZONE 'Asia/Tokyo' AS due_at
    FROM hours WHERE due_hour BETWEEN 0 AND 23
), starts AS (
    SELECT job_id, min(period_start_time) AS began
    FROM job_runs GROUP BY job_id, run_id HAVING bool_or(trigger_type = 'CRON')
)
SELECT due.job_id, schedule_date, due_at, min(began) AS started_at,
       if(started_at IS NULL, 'missed', 'late') AS problem
FROM due LEFT JOIN starts
    ON due.job_id = starts.job_id AND began >= due_at AND began < due_at + INTERVAL 24 HOURS
GROUP BY due.job_id, schedule_date, due_at
HAVING started_at IS NULL OR started_at > due_at + INTERVAL 15 MINUTES
