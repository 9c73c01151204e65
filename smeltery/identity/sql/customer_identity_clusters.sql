-- Each customer id with the least id that it reaches through shared addresses.
WITH RECURSIVE holdings AS (
    FROM (SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
          FROM raw_customers WHERE customer_id IS NOT NULL AND contains(email, '@'))
    QUALIFY count(*) OVER (PARTITION BY address) <= 10
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM holdings a JOIN holdings b USING (address)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reach JOIN links ON reached = here
)
SELECT customer_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY customer_id
