-- Rank the games that each user of the model in service has not played, and keep the best.
WITH pairs AS (
    SELECT u.user_id, g.game_id,
        (SELECT coalesce(max(weight), 0) FROM fm_weights WHERE term = 'bias')
        + u.weight + g.weight + list_dot_product(u.factors, g.factors) AS score
    FROM fm_weights u, fm_weights g
    WHERE u.term = 'user' AND u.user_id IS NOT NULL AND g.term = 'game' AND g.game_id IS NOT NULL
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, game_id))::INT AS rank,
    game_id, score
FROM pairs ANTI JOIN interactions USING (user_id, game_id)
QUALIFY rank <= 10
