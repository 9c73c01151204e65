-- Each job's usage per day, and the part that was recorded more than 48 hours late.
SELECT usage_date, usage_metadata.job_id AS job_id, count(*) AS records,
       coalesce(sum(usage_quantity), 0)::DECIMAL(28,6) AS total_usage,
       coalesce(sum(usage_quantity) FILTER (recorded_at > usage_start_time + INTERVAL 48 HOURS), 0)
           ::DECIMAL(28,6) AS late_usage
FROM billing_usage
GROUP BY ALL
