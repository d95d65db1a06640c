-- Copy the study artifacts of some experiments' live runs into one folder tree.
SELECT run_id, path, experiment_name, if(copy IS NULL, 'error', 'copied') AS status,
    octet_length(copy) AS size_bytes, sha256(copy) AS sha256
FROM (
    SELECT *, if(list_has_any(string_split(path, '/'), ['', '.', '..']), NULL, content) AS copy
    FROM run_artifacts WHERE contains(split_part(path, '/', 1), 'study_db')
) JOIN runs USING (run_id) JOIN experiments USING (experiment_id)
WHERE lifecycle_stage = 'active'
  AND experiment_name IN (SELECT experiment_name FROM tuning_configs)
