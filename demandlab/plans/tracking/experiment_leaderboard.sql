-- Pick the ``k`` runs with the lowest RMSE in each experiment.
SELECT experiment_id,
    (row_number() OVER (PARTITION BY experiment_id ORDER BY metrics['rmse'], start_time, run_id)
        )::INT AS rank,
    experiment_name, run_id, metrics['rmse'] AS rmse,
    run_id IN (SELECT run_id FROM run_artifacts WHERE path LIKE 'model/%' AND content IS NOT NULL)
        AS has_model
FROM runs JOIN experiments USING (experiment_id)
WHERE lifecycle_stage = 'active' AND status = 'FINISHED' AND isfinite(metrics['rmse'])
QUALIFY rank <= 10
