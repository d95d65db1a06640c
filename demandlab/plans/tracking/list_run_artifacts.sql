-- Take stock of the files in the artifact folders of all runs.
SELECT run_id, path, experiment_id, split_part(path, '/', 1) AS top_level,
    octet_length(content) AS size_bytes, contains(top_level, 'study_db') AS in_study_folder,
    regexp_full_match(path, 'study_db/[^/]+\.db') AS is_study_file
FROM run_artifacts JOIN runs USING (run_id)
WHERE content IS NOT NULL AND NOT list_has_any(string_split(path, '/'), ['', '.', '..'])
