-- Each month's usage by owner, under the name that the owner had at the time.
WITH owned AS (
    SELECT *, CASE WHEN usage_metadata.dlt_pipeline_id IS NOT NULL THEN 'flow'
                   WHEN usage_metadata.job_id IS NOT NULL THEN 'job'
                   ELSE 'unattributed' END AS owner_kind,
           coalesce(usage_metadata.dlt_pipeline_id, usage_metadata.job_id) AS owner_id
    FROM billing_usage
), versions AS (
    SELECT 'job' AS kind, job_id AS id, name, change_time FROM job_versions
    UNION ALL SELECT 'flow', pipeline_id, name, change_time FROM flow_versions
)
SELECT date_trunc('month', usage_date)::DATE AS usage_month, owner_kind, owner_id, owner_name,
       count(*) AS records, coalesce(sum(usage_quantity), 0)::DECIMAL(28,6) AS total_usage
FROM (
    SELECT *, (SELECT last(name ORDER BY change_time) FROM versions
               WHERE kind = owner_kind AND id = owner_id AND change_time <= usage_start_time)
              AS owner_name
    FROM owned
)
GROUP BY ALL
