-- Each flow's successful refreshes up to noon on 31 March, and the longest gap between them.
WITH completed AS (
    SELECT pipeline_id, max(period_end_time) AS completed_at
    FROM flow_updates
    WHERE result_state = 'COMPLETED' AND period_end_time <= '2025-03-31 12:00:00+00'
    GROUP BY pipeline_id, update_id
), gaps AS (
    SELECT *, lag(completed_at) OVER (PARTITION BY pipeline_id ORDER BY completed_at) AS previous
    FROM completed
)
SELECT pipeline_id, flow_name, count(completed_at) AS completions,
       max(completed_at) AS last_completed_at,
       max(epoch_us(completed_at) - epoch_us(previous)) / 1e6 AS longest_gap_seconds,
       coalesce(last_completed_at < '2025-03-30 12:00:00+00', true) AS stale
FROM (SELECT pipeline_id, last(name ORDER BY change_time) AS flow_name
      FROM flow_versions GROUP BY 1)
LEFT JOIN gaps USING (pipeline_id)
GROUP BY pipeline_id, flow_name
