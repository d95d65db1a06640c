-- Describe every play by the latest attributes of its user and its game.
WITH users AS (
    FROM user_features WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, record_id DESC) = 1
), games AS (
    FROM game_features WHERE game_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY event_time DESC, record_id DESC) = 1
)
SELECT DISTINCT interaction_id, user_id, game_id, if(isfinite(rating), rating, NULL) AS rating,
    segment, market, if(isfinite(balance), balance, NULL) AS balance,
    game_type, if(isfinite(price), price, NULL) AS price
FROM interactions LEFT JOIN users USING (user_id) LEFT JOIN games USING (game_id)
