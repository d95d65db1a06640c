-- List the sets of parameters that a study evaluated more than once.
SELECT study_id, min(trial_number) AS first_number, max(trial_number) AS last_number,
    count(*) AS n_trials,
    min(objective_values[1]) FILTER (isfinite(objective_values[1])) AS min_value,
    max(objective_values[1]) FILTER (isfinite(objective_values[1])) AS max_value
FROM trials
WHERE state = 'COMPLETE' AND cardinality(params) > 0
GROUP BY study_id, list_sort(map_entries(params))
HAVING n_trials >= 2
