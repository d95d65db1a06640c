-- Offer users without a term in the model what their segment plays most.
WITH users AS (
    FROM user_features WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, record_id DESC) = 1
), popularity AS (
    SELECT segment, game_id, count(DISTINCT user_id) AS n_players
    FROM interactions JOIN users USING (user_id) WHERE game_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY n_players DESC, game_id))::INT AS rank,
    game_id, n_players
FROM users ANTI JOIN (SELECT user_id FROM fm_weights WHERE term = 'user') USING (user_id)
JOIN popularity ON popularity.segment IS NOT DISTINCT FROM users.segment
ANTI JOIN interactions USING (user_id, game_id)
QUALIFY rank <= 10
