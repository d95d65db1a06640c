-- Rebuild the study archive so that a name identifies exactly one study.
WITH firsts AS (
    FROM studies QUALIFY study_id = min(study_id) OVER (PARTITION BY source_file)
), merged AS (
    FROM firsts QUALIFY count(*) OVER (PARTITION BY study_name) = 1
)
SELECT study_name, trial_number, source_file,
    coalesce(array_to_string(directions, ','), '') AS directions, state,
    if(isfinite(objective_values[1]), objective_values[1], NULL) AS value,
    coalesce(len(objective_values), 0)::INT AS n_values,
    coalesce(cardinality(params), 0)::INT AS n_params,
    coalesce(cardinality(intermediate), 0)::INT AS n_intermediate, started_at, completed_at
FROM merged JOIN trials USING (study_id)
