-- Flatten the live runs of some experiments into plain columns.
SELECT run_id, experiment_name, status, start_time,
    CASE WHEN end_time >= start_time THEN (epoch_us(end_time) - epoch_us(start_time)) // 1000 END
        AS duration_ms,
    params['category'] AS category, params['learning_rate'] AS learning_rate,
    if(isfinite(metrics['rmse']), metrics['rmse'], NULL) AS rmse,
    if(isfinite(metrics['mae']), metrics['mae'], NULL) AS mae,
    coalesce(cardinality(params), 0)::INT AS n_params
FROM runs JOIN experiments USING (experiment_id)
WHERE lifecycle_stage = 'active'
  AND experiment_name IN (SELECT experiment_name FROM tuning_configs)
