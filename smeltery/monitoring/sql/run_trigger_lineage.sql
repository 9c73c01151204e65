-- Each run with the root of its chain, found by walking down from the roots.
WITH RECURSIVE parents AS (
    SELECT run_id, min(known) AS parent
    FROM job_runs LEFT JOIN (SELECT DISTINCT run_id AS known FROM job_runs) ON known = parent_run_id
    GROUP BY run_id
), walk AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.run_id, root_run_id, depth + 1 FROM walk JOIN parents ON parent = walk.run_id
)
SELECT run_id, root_run_id, depth, chain_runs
FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_run_id) AS chain_runs FROM walk)
    USING (run_id)
