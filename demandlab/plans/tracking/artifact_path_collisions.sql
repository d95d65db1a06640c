-- Reveal study artifacts that several runs of an experiment saved under one path.
WITH files AS (
    SELECT *,
        row_number() OVER (PARTITION BY experiment_id, path ORDER BY start_time DESC, run_id DESC)
            = 1 AS kept
    FROM run_artifacts JOIN runs USING (run_id)
    WHERE lifecycle_stage = 'active' AND content IS NOT NULL
      AND contains(split_part(path, '/', 1), 'study_db')
)
SELECT experiment_id, path, count(*) AS n_runs, count(DISTINCT content) AS n_contents,
    max(run_id) FILTER (kept) AS kept_run_id,
    (sum(octet_length(content)) FILTER (NOT kept))::BIGINT AS overwritten_bytes
FROM files
GROUP BY experiment_id, path
HAVING n_runs >= 2
