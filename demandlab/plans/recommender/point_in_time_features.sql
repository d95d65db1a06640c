-- Describe every play by the attributes that were true when it happened.
WITH users AS (
    FROM user_features WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY record_id DESC) = 1
), games AS (
    FROM game_features WHERE game_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, event_time ORDER BY record_id DESC) = 1
)
SELECT DISTINCT interaction_id,
    u.record_id AS user_record_id, segment, if(isfinite(balance), balance, NULL) AS balance,
    g.record_id AS game_record_id, game_type, if(isfinite(price), price, NULL) AS price
FROM interactions i
ASOF LEFT JOIN users u ON u.user_id = i.user_id AND u.event_time <= i.event_time
ASOF LEFT JOIN games g ON g.game_id = i.game_id AND g.event_time <= i.event_time
