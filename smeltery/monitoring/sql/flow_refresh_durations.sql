-- The number and mean duration of each flow's completed incremental and full refreshes.
SELECT pipeline_id, count(*) FILTER (NOT in_full) AS incremental_refreshes,
       count(*) FILTER (in_full) AS full_refreshes,
       avg(took) FILTER (NOT in_full) AS incremental_seconds,
       avg(took) FILTER (in_full) AS full_seconds
FROM (
    SELECT pipeline_id, coalesce(bool_or(full_refresh), false) AS in_full,
           (epoch_us(max(period_end_time)) - epoch_us(min(period_start_time))) / 1e6 AS took
    FROM flow_updates GROUP BY pipeline_id, update_id HAVING bool_or(result_state = 'COMPLETED')
)
GROUP BY pipeline_id
