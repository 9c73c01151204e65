-- The moves between statuses and the days spent before each.
-- uses: ranked_orders
WITH loads AS (
    SELECT *, (_ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date
    FROM ranked_orders WHERE order_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY order_id, _ingested_at)
), entries AS (
    FROM loads WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
), moves AS (
    SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
           ingest_date - lag(ingest_date) OVER w AS wait
    FROM entries WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(wait) AS mean_wait_days, max(wait)::INT AS max_wait_days
FROM moves
WHERE wait IS NOT NULL
GROUP BY from_status, to_status
