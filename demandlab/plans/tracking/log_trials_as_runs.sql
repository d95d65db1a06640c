-- Make the trials of tuning jobs visible as runs of their experiments.
WITH ended AS (
    SELECT *, map_concat(
        MAP {'category': category, 'n_trials': n_trials, 'test_size': test_size},
        map_from_entries([e FOR e IN coalesce(map_entries(params), []) IF e.value IS NOT NULL])
    ) AS logged
    FROM trials JOIN studies USING (study_id) JOIN tuning_configs USING (job_name)
    WHERE state IN ('COMPLETE', 'PRUNED', 'FAIL')
)
SELECT trial_id, md5('trial|' || trial_id) AS run_id, experiment_name,
    if(state = 'FAIL', 'FAILED', 'FINISHED') AS status,
    started_at AS start_time, completed_at AS end_time,
    array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(logged))], ';')
        AS params_text,
    if(isfinite(objective_values[1]), objective_values[1], NULL) AS objective,
    'artifacts/' || run_id AS artifact_uri
FROM ended
