-- Write rated plays as sparse vectors, the input format of most factorization machine trainers.
WITH users AS (
    FROM user_features WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, record_id DESC) = 1
), games AS (
    FROM game_features WHERE game_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY event_time DESC, record_id DESC) = 1
), rated AS (
    SELECT DISTINCT * FROM interactions
    WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND isfinite(rating)
), examples AS (
    FROM rated LEFT JOIN users USING (user_id) LEFT JOIN games USING (game_id)
), fields AS (
    SELECT interaction_id, unnest([1, 2, 3, 4, 5]) AS block, unnest([user_id, game_id]) AS number,
        unnest([NULL, NULL, device, segment, game_type]) AS word
    FROM examples
), entries(interaction_id, index, value) AS (
    SELECT interaction_id, dense_rank() OVER (ORDER BY block, number, word) + 1, 1e0
    FROM fields WHERE number IS NOT NULL OR word IS NOT NULL
    UNION ALL
    SELECT interaction_id, 0, balance FROM examples WHERE isfinite(balance) AND balance <> 0
    UNION ALL
    SELECT interaction_id, 1, price FROM examples WHERE isfinite(price) AND price <> 0
)
SELECT interaction_id, rating AS label, (SELECT max(index) + 1 FROM entries) AS n_features,
    list(index ORDER BY index) AS feature_indices, list(value ORDER BY index) AS feature_values
FROM rated JOIN entries USING (interaction_id)
GROUP BY interaction_id, rating
