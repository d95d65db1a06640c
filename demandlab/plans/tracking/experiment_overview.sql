-- Give the run counts and the artifact storage of every experiment.
WITH files AS (
    SELECT *, lifecycle_stage = 'active' AS live
    FROM experiments LEFT JOIN runs USING (experiment_id) LEFT JOIN run_artifacts USING (run_id)
)
SELECT experiment_id, experiment_name,
    count(DISTINCT run_id) FILTER (live) AS n_live,
    count(DISTINCT run_id) FILTER (NOT live) AS n_deleted,
    count(DISTINCT run_id) FILTER (live AND status = 'FINISHED') AS n_finished,
    count(DISTINCT run_id) FILTER (live AND status = 'FAILED') AS n_failed,
    max(start_time) FILTER (live) AS last_start,
    count(path) FILTER (live) AS n_files,
    count(path) FILTER (live AND content IS NULL) AS n_unreadable,
    coalesce(sum(octet_length(content)) FILTER (live), 0)::BIGINT AS live_bytes,
    coalesce(sum(octet_length(content)) FILTER (NOT live), 0)::BIGINT AS deleted_bytes
FROM files
GROUP BY experiment_id, experiment_name
