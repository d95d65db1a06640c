-- Recompute each run's validation metrics from the predictions that it saved.
WITH lines AS (
    SELECT run_id, unnest([''] || regexp_split_to_array(decode(content), '\r?\n')[2:]) AS line
    FROM run_artifacts WHERE path = 'eval/predictions.csv' AND content IS NOT NULL
), parsed AS (
    SELECT *, if(regexp_full_match(line, '-?\d+(\.\d+)?,-?\d+(\.\d+)?'), line, NULL) AS good,
        string_split(good, ',')[1]::DOUBLE AS label, string_split(good, ',')[2]::DOUBLE AS guess
    FROM lines
)
SELECT run_id, count(good) AS n, count(*) FILTER (line <> '' AND good IS NULL) AS n_bad,
    avg((guess - label) ^ 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(guess - label)) AS mae,
    CASE WHEN min(label) < max(label) THEN 1 - mse / var_pop(label) END AS r2
FROM parsed
GROUP BY run_id
