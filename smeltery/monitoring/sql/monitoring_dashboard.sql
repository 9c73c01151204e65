-- The rows of all four views of both dashboards.
WITH boards (dashboard, word, since, job_ids, flow_ids) AS (
    SELECT 'etl', 'ETL', TIMESTAMPTZ '2025-03-01 12:00:00+00',
           ['900000000000101', '900000000000202', '900000000000303'],
           ['f10a0000-0000-4000-8000-000000000001']
    UNION ALL
    SELECT 'orders', 'Orders', TIMESTAMPTZ '2025-03-11 06:30:00+00',
           (SELECT list(job_id) FROM job_versions WHERE contains(name, 'Orders')),
           (SELECT list(pipeline_id) FROM flow_versions WHERE contains(name, 'Orders'))
)
SELECT dashboard, 'job_run_history' AS dataset,
       (period_start_time AT TIME ZONE 'UTC')::DATE AS report_date, result_state AS label,
       count(*)::DECIMAL(28,6) AS figure
FROM boards
JOIN (SELECT DISTINCT job_id, name FROM job_versions) ON contains(name, word)
JOIN job_runs USING (job_id)
WHERE result_state IS NOT NULL AND period_start_time >= since
GROUP BY ALL
UNION ALL
SELECT dashboard, 'task_duration_trend', (period_start_time AT TIME ZONE 'UTC')::DATE, task_key,
       execution_duration_seconds::DECIMAL(28,6)
FROM boards JOIN task_runs ON period_start_time >= since
WHERE execution_duration_seconds IS NOT NULL
  AND job_id IN (SELECT job_id FROM job_versions WHERE name LIKE '%' || word || '%Orchestration%')
UNION ALL
SELECT dashboard, 'daily_usage', usage_date, NULL, sum(usage_quantity)::DECIMAL(28,6)
FROM boards JOIN billing_usage ON usage_date >= (since AT TIME ZONE 'UTC')::DATE
WHERE list_contains(job_ids, usage_metadata.job_id)
   OR list_contains(flow_ids, usage_metadata.dlt_pipeline_id)
GROUP BY ALL
UNION ALL
SELECT dashboard, 'flow_update_history', (period_start_time AT TIME ZONE 'UTC')::DATE, result_state,
       count(*)::DECIMAL(28,6)
FROM boards JOIN flow_updates ON period_start_time >= since
WHERE result_state IS NOT NULL
  AND pipeline_id IN (SELECT pipeline_id FROM flow_versions WHERE contains(name, word))
GROUP BY ALL
