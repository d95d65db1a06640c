-- Follow the objective from the low to the high settings of each numeric parameter.
WITH settings AS (
    SELECT study_id, trial_id, objective_values[1] AS value,
        unnest(map_keys(params)) AS param, unnest(map_values(params)) AS setting
    FROM trials WHERE state = 'COMPLETE' AND isfinite(objective_values[1])
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(setting, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(setting AS DOUBLE)) THEN try_cast(setting AS DOUBLE) END AS number
    FROM settings WHERE setting IS NOT NULL
), binned AS (
    SELECT *, (5 * (rank() OVER (axis ORDER BY number) - 1) // count(*) OVER axis)::INT AS bin
    FROM parsed WHERE number IS NOT NULL
    WINDOW axis AS (PARTITION BY study_id, param)
)
SELECT study_id, param, bin, count(*) AS n_trials, min(number) AS low, max(number) AS high,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM binned
GROUP BY ALL
