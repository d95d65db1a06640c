-- Score each hyperparameter by a one-way analysis of variance of the objective.
WITH settings AS (
    SELECT study_id, trial_id, objective_values[1] AS value,
        unnest(map_keys(params)) AS param, unnest(map_values(params)) AS setting
    FROM trials WHERE state = 'COMPLETE' AND isfinite(objective_values[1])
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(setting, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(setting AS DOUBLE)) THEN try_cast(setting AS DOUBLE) END AS number
    FROM settings WHERE setting IS NOT NULL
), grouped AS (
    SELECT *, count(number) OVER axis = count(*) OVER axis AS is_numeric,
        if(is_numeric, (4 * (rank() OVER (axis ORDER BY number) - 1) // count(*) OVER axis)::TEXT,
            setting) AS grp,
        avg(value) OVER axis AS mean
    FROM parsed
    WINDOW axis AS (PARTITION BY study_id, param)
), shares AS (
    SELECT study_id, param, count(*) AS n, is_numeric, count(DISTINCT grp) AS n_groups,
        CASE WHEN n_groups > 1 AND min(value) < max(value)
            THEN sum((group_mean - mean) ^ 2) / sum((value - mean) ^ 2) END AS explained
    FROM (SELECT *, avg(value) OVER (PARTITION BY study_id, param, grp) AS group_mean FROM grouped)
    GROUP BY study_id, param, is_numeric
)
SELECT * REPLACE (if(explained < 1e-12, 0, explained) AS explained) FROM shares WHERE n >= 10
