-- Maintain a scoreboard of the running searches.
WITH valued AS (
    SELECT *,
        if(state = 'COMPLETE' AND isfinite(objective_values[1]), objective_values[1], NULL)
            AS value,
        if(directions[1] = 'MAXIMIZE', -value, value) AS loss
    FROM studies JOIN trials USING (study_id)
)
SELECT study_id, count(*) AS n_trials, count(value) AS n_scored,
    count(*) FILTER (state = 'PRUNED') AS n_pruned, count(*) FILTER (state = 'FAIL') AS n_failed,
    first(trial_number ORDER BY loss, trial_number) FILTER (value IS NOT NULL) AS best_number,
    first(value ORDER BY loss, trial_number) FILTER (value IS NOT NULL) AS best_value,
    max(completed_at) AS last_completed
FROM valued
GROUP BY study_id
