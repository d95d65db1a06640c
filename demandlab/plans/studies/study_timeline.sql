-- Account for the time that each study took.
WITH timed AS (
    FROM trials WHERE completed_at > started_at
), measured AS (
    SELECT *,
        (SELECT count(*) FROM timed other WHERE other.study_id = timed.study_id
            AND other.started_at <= timed.started_at AND timed.started_at < other.completed_at
        ) AS n_running,
        max(completed_at) OVER (PARTITION BY study_id ORDER BY started_at, trial_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM timed
)
SELECT study_id, count(*) AS n_timed, min(started_at) AS first_start, max(completed_at) AS last_end,
    sum(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS trial_seconds,
    sum(greatest(0, epoch_us(completed_at) - epoch_us(greatest(started_at, covered_until)))) / 1e6
        AS busy_seconds,
    max(n_running) AS peak_parallel
FROM measured
GROUP BY study_id
