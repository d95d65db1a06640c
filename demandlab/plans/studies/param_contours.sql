-- Map the objective over each two numeric parameters of a study.
WITH settings AS (
    SELECT study_id, trial_id, objective_values[1] AS value,
        unnest(map_keys(params)) AS param, unnest(map_values(params)) AS setting
    FROM trials WHERE state = 'COMPLETE' AND isfinite(objective_values[1])
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(setting, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(setting AS DOUBLE)) THEN try_cast(setting AS DOUBLE) END AS number
    FROM settings WHERE setting IS NOT NULL
), binned AS (
    SELECT *, (3 * (rank() OVER (axis ORDER BY number) - 1) // count(*) OVER axis)::INT AS bin
    FROM parsed WHERE number IS NOT NULL
    WINDOW axis AS (PARTITION BY study_id, param)
)
SELECT a.study_id, a.param AS param_a, b.param AS param_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS n_trials, avg(a.value) AS mean_value
FROM binned a JOIN binned b ON a.trial_id = b.trial_id AND a.param < b.param
GROUP BY ALL
