-- Place each scored trial on one axis per hyperparameter.
WITH settings AS (
    SELECT study_id, trial_id, objective_values[1] AS value,
        unnest(map_keys(params)) AS param, unnest(map_values(params)) AS setting
    FROM trials WHERE state = 'COMPLETE' AND isfinite(objective_values[1])
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(setting, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(setting AS DOUBLE)) THEN try_cast(setting AS DOUBLE) END AS number
    FROM settings WHERE setting IS NOT NULL
)
SELECT study_id, trial_id, param, setting,
    (rank() OVER rising - 1 + count(*) OVER rising) / 2 / count(*) OVER axis AS position, value
FROM parsed
WINDOW axis AS (PARTITION BY study_id, param),
    rising AS (axis ORDER BY number NULLS FIRST, if(number IS NULL, setting, NULL))
