-- Keep the trade-offs worth considering in studies with several objectives.
WITH competing AS (
    SELECT study_id, trial_number, objective_values,
        [if(p[2] = 'MAXIMIZE', -p[1], p[1]) FOR p IN list_zip(objective_values, directions)]
            AS costs
    FROM trials JOIN studies USING (study_id)
    WHERE state = 'COMPLETE' AND len(directions) >= 2 AND len(objective_values) = len(directions)
      AND len([v FOR v IN objective_values IF isfinite(v)]) = len(directions)
)
SELECT study_id, trial_number, objective_values
FROM competing t ANTI JOIN competing rival
    ON rival.study_id = t.study_id AND rival.costs <> t.costs
    AND list_bool_and([p[1] <= p[2] FOR p IN list_zip(rival.costs, t.costs)])
