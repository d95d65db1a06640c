-- Group runs into families by the first run of their chain of parents.
WITH RECURSIVE descent AS (
    SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth FROM runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT runs.run_id, root_run_id, depth + 1
    FROM descent JOIN runs ON runs.parent_run_id = descent.run_id
), families AS (
    SELECT *, count(*) OVER (PARTITION BY root_run_id) AS family_size FROM descent
)
SELECT run_id, root_run_id, depth, family_size FROM runs LEFT JOIN families USING (run_id)
