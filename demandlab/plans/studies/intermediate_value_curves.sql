-- Overlay the values that a study's trials reported while they ran.
WITH entries AS (
    SELECT study_id, trial_id, state,
        unnest(map_keys(intermediate)) AS step, unnest(map_values(intermediate)) AS value
    FROM trials
), points AS (
    SELECT *, max(step) OVER (PARTITION BY trial_id) AS last_step FROM entries WHERE isfinite(value)
)
SELECT study_id, step, count(*) AS n_trials, min(value) AS min_value, median(value) AS median_value,
    max(value) AS max_value,
    count(*) FILTER (state = 'PRUNED' AND step = last_step) AS n_pruned_here
FROM points
GROUP BY ALL
