-- Ask how much each job would have lost by stopping its searches early.
WITH valued AS (
    SELECT *,
        if(state = 'COMPLETE' AND isfinite(objective_values[1]), objective_values[1], NULL)
            AS value,
        if(directions[1] = 'MAXIMIZE', -value, value) AS loss
    FROM studies JOIN trials USING (study_id)
), bests AS (
    SELECT coalesce(job_name, '') AS job_name, study_id, budget,
        min(loss) FILTER (trial_number < budget) AS early, min(loss) AS final
    FROM (SELECT *, unnest([5, 10, 20, 30, 50]) AS budget FROM valued WHERE value IS NOT NULL)
    GROUP BY ALL
)
SELECT job_name, budget, count(*) AS n_studies, count(early) AS n_started,
    count(*) FILTER (early = final) AS n_reached,
    avg(abs(early - final) / abs(final)) FILTER (final <> 0) AS mean_gap
FROM bests
GROUP BY ALL
