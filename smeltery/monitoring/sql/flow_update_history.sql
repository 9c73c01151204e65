-- The closing log rows of the matching flows in the last 30 days.
SELECT (period_start_time AT TIME ZONE 'UTC')::DATE AS update_date, result_state,
       count(*) AS update_count
FROM flow_updates
WHERE pipeline_id IN (SELECT pipeline_id FROM flow_versions WHERE contains(name, 'ETL'))
  AND result_state IS NOT NULL AND period_start_time >= '2025-03-01 12:00:00+00'
GROUP BY ALL
ORDER BY ALL
