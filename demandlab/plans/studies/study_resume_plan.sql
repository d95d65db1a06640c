-- Say how many trials each configured study still has to start, and under which numbers.
WITH targets AS (
    SELECT study_id, try_cast(n_trials AS BIGINT) AS target
    FROM studies JOIN tuning_configs USING (job_name)
    WHERE regexp_full_match(n_trials, '\d+') AND target > 0
), judged AS (
    SELECT *, state = 'RUNNING' AND (started_at IS NULL
        OR started_at < max(greatest(started_at, completed_at)) OVER () - INTERVAL 1 HOUR) AS stale
    FROM trials
)
SELECT study_id, target, count(*) FILTER (state IN ('COMPLETE', 'PRUNED', 'FAIL')) AS n_ended,
    count(*) FILTER (stale) AS n_stale,
    count(*) FILTER (state IN ('RUNNING', 'WAITING') AND NOT stale) AS n_pending,
    greatest(target - n_ended - n_pending, 0) AS n_to_start,
    coalesce(max(trial_number) + 1, 0) AS next_number
FROM targets LEFT JOIN judged USING (study_id)
GROUP BY study_id, target
