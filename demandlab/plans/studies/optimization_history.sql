-- Show at every trial the best result that its study had reached by then.
WITH valued AS (
    SELECT *,
        if(state = 'COMPLETE' AND isfinite(objective_values[1]), objective_values[1], NULL)
            AS value,
        if(directions[1] = 'MAXIMIZE', -value, value) AS loss
    FROM studies JOIN trials USING (study_id)
)
SELECT t.study_id, t.trial_number, t.value,
    first(e.value ORDER BY e.loss, e.trial_number) AS best_so_far,
    first(e.trial_number ORDER BY e.loss, e.trial_number) AS best_number,
    best_number IS NOT DISTINCT FROM t.trial_number AS improved
FROM valued t LEFT JOIN (FROM valued WHERE value IS NOT NULL) e
    ON e.study_id = t.study_id AND e.trial_number <= t.trial_number
GROUP BY t.study_id, t.trial_number, t.value
