-- Sum up how each user has played each game.
SELECT user_id, game_id, count(*) AS n_plays, count(DISTINCT event_time::DATE) AS n_days,
    coalesce(sum(stake_cents), 0)::BIGINT AS stake_cents,
    count(*) FILTER (isfinite(rating)) AS n_ratings,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating,
    last(rating ORDER BY event_time, interaction_id) FILTER (isfinite(rating)) AS last_rating,
    min(event_time) AS first_played, max(event_time) AS last_played,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS play_share
FROM (SELECT DISTINCT * FROM interactions WHERE user_id IS NOT NULL AND game_id IS NOT NULL)
GROUP BY user_id, game_id
