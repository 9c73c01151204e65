-- Each version of each customer with its period of validity.
-- uses: ranked_customers
WITH sightings AS (
    FROM ranked_customers
    WHERE customer_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY customer_id, _ingested_at)
), versions AS (
    FROM sightings
    QUALIFY [name, email, segment] IS DISTINCT FROM
            lag([name, email, segment]) OVER (PARTITION BY customer_id ORDER BY _ingested_at)
)
SELECT customer_id, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to,
       name, email, segment, valid_to IS NULL AS is_current
FROM versions
