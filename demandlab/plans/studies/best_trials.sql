-- Name the winner of every study, with its value and parameters.
WITH valued AS (
    SELECT *,
        if(state = 'COMPLETE' AND isfinite(objective_values[1]), objective_values[1], NULL)
            AS value,
        if(directions[1] = 'MAXIMIZE', -value, value) AS loss
    FROM studies LEFT JOIN trials USING (study_id)
)
SELECT study_id, study_name, count(trial_id) OVER study AS n_trials,
    count(value) OVER study AS n_scored,
    if(value IS NULL, NULL, trial_number) AS best_number, value AS best_value,
    if(value IS NULL, NULL, coalesce(array_to_string(
        [e.key || '=' || e.value FOR e IN list_sort(map_entries(params)) IF e.value IS NOT NULL],
        ';'), '')) AS best_params
FROM valued
WINDOW study AS (PARTITION BY study_id)
QUALIFY row_number() OVER (study ORDER BY loss NULLS LAST, trial_number) = 1
