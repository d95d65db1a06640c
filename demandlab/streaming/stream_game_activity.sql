-- Maintain each game's plays, stakes and ratings over the seven days up to every day.
WITH windows AS (
    SELECT *, event_time::DATE + unnest(range(7))::INT AS last_day
    FROM (SELECT DISTINCT * FROM interactions WHERE game_id IS NOT NULL)
)
SELECT game_id, last_day, count(*) AS n_plays, coalesce(sum(stake_cents), 0)::BIGINT AS stake_cents,
    count(*) FILTER (isfinite(rating)) AS n_ratings,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM windows
GROUP BY game_id, last_day
