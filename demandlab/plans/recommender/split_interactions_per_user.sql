-- Split the rated plays of each user separately.
WITH rated AS (
    SELECT DISTINCT * FROM interactions
    WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND isfinite(rating)
)
SELECT interaction_id, user_id, count(*) OVER own AS n_user,
    if(row_number() OVER (own ORDER BY md5('42|split|' || interaction_id), interaction_id)
        <= ceil(0.25 * n_user), 'valid', 'train') AS split
FROM rated
WINDOW own AS (PARTITION BY user_id)
