-- Each order date's completed revenue, computed afresh for every ingest day, where it changed.
-- uses: ranked_orders
WITH versions AS (SELECT *, (_ingested_at AT TIME ZONE 'UTC')::DATE AS arrived FROM ranked_orders),
known AS (
    SELECT *, place = min(place) OVER (PARTITION BY ingest_date, order_id) AS is_latest
    FROM (SELECT DISTINCT arrived AS ingest_date FROM versions)
    JOIN versions ON arrived <= ingest_date
), revenue AS (
    SELECT order_date, ingest_date,
           coalesce(sum(amount) FILTER (is_latest AND amount > 0 AND status = 'completed'), 0)
               ::DECIMAL(20,2) AS known_amount
    FROM known WHERE order_date IS NOT NULL GROUP BY order_date, ingest_date
)
SELECT *, (known_amount - lag(known_amount, 1, 0) OVER w)::DECIMAL(20,2) AS change_amount
FROM revenue
WINDOW w AS (PARTITION BY order_date ORDER BY ingest_date)
QUALIFY change_amount <> 0
